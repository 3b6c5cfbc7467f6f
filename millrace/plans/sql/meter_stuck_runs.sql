WITH seconds AS (
    SELECT meter_key, read_time, max(usage_kwh) AS usage_kwh
    FROM energy_readings
    WHERE meter_key IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY meter_key ORDER BY read_time)
            - row_number() OVER (PARTITION BY meter_key, usage_kwh ORDER BY read_time) AS run
    FROM seconds
)
SELECT meter_key, min(read_time) AS first_time, max(read_time) AS last_time,
       count(*) AS run_length, usage_kwh
FROM runs
GROUP BY meter_key, usage_kwh, run
HAVING count(*) >= 5
