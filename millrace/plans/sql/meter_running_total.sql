WITH seconds AS (
    SELECT meter_key, read_time, date_trunc('month', usage_day) AS usage_month,
           sum(DISTINCT usage_kwh) AS second_usage
    FROM $reading_hours
    WHERE meter_key IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT meter_key, read_time, second_usage,
       sum(second_usage) OVER (PARTITION BY meter_key, usage_month ORDER BY read_time)
           AS month_to_date
FROM seconds
