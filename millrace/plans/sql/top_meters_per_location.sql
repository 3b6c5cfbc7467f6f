WITH totals AS (
    SELECT meter_location, meter_key, sum(usage_kwh) AS total_usage
    FROM energy_readings
    WHERE meter_key IS NOT NULL AND meter_location IS NOT NULL AND usage_kwh IS NOT NULL
    GROUP BY ALL
)
SELECT meter_location,
       row_number() OVER (PARTITION BY meter_location ORDER BY total_usage DESC, meter_key)::INTEGER
           AS usage_rank,
       meter_key, total_usage,
       total_usage / nullif(sum(total_usage) OVER (PARTITION BY meter_location), 0)
           AS location_share
FROM totals
QUALIFY usage_rank <= 10
