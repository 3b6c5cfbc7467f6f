WITH hours AS (
    SELECT meter_location, usage_day, hour(make_timestamp(hour_start * 1000000))::INTEGER AS hour_no,
           sum(usage_kwh) AS hour_load
    FROM $reading_hours
    WHERE meter_location IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT meter_location, usage_day, first(hour_no ORDER BY hour_load DESC, hour_no) AS peak_hour,
       max(hour_load) AS peak_usage, sum(hour_load) AS total_usage,
       CASE WHEN peak_usage > 0 THEN total_usage / (24 * peak_usage) END AS load_factor
FROM hours
GROUP BY meter_location, usage_day
