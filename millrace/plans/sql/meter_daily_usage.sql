WITH daily AS (
    SELECT meter_key, usage_day, count(*) AS reading_count, sum(usage_kwh) AS total_usage
    FROM $reading_hours
    WHERE usage_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       sum(other.total_usage) FILTER (other.usage_day = today.usage_day - 1) AS previous_day_usage,
       sum(other.total_usage) AS week_usage, count(*)::INTEGER AS week_days
FROM daily AS today
JOIN daily AS other
    ON other.meter_key = today.meter_key
   AND other.usage_day BETWEEN today.usage_day - 6 AND today.usage_day
GROUP BY ALL
