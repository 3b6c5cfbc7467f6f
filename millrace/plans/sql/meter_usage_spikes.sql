SELECT meter_key, read_time, usage_kwh, count(*) OVER history AS history_count,
       avg(usage_kwh) OVER history AS history_mean
FROM energy_readings
WHERE meter_key IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
WINDOW history AS (
    PARTITION BY meter_key ORDER BY read_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10 AND history_mean > 0 AND usage_kwh > 3 * history_mean
