SELECT meter_location, floor(read_time / 900)::BIGINT * 900 AS bucket_start,
       count(*) AS reading_count,
       first(usage_kwh ORDER BY read_time, usage_kwh) AS first_usage,
       last(usage_kwh ORDER BY read_time, usage_kwh) AS last_usage,
       min(usage_kwh) AS min_usage, max(usage_kwh) AS max_usage
FROM energy_readings
WHERE meter_location IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
GROUP BY ALL
