SELECT meter_location, floor(read_time / 300)::BIGINT * 300 AS window_start,
       count(*) AS reading_count, sum(usage_kwh::DOUBLE) AS total_usage,
       max(usage_kwh)::DOUBLE AS max_usage
FROM $energy_rows
WHERE usage_kwh IS NOT NULL AND meter_location IS NOT NULL AND arrival - read_time <= 600
GROUP BY ALL
