WITH hours AS (
    SELECT city_name AS meter_location, hour_start, floor(max(temp_f) / 5)::BIGINT * 5 AS band_low
    FROM $poll_hours
    GROUP BY ALL
)
SELECT meter_location, band_low, count(*) AS reading_count, avg(usage_kwh) AS avg_usage,
       median(usage_kwh) AS median_usage, max(usage_kwh) AS max_usage
FROM $reading_hours JOIN hours USING (meter_location, hour_start)
WHERE band_low IS NOT NULL AND usage_kwh IS NOT NULL
GROUP BY ALL
