SELECT meter_key, avg(usage_kwh) + 4 * stddev_samp(usage_kwh) AS usage_limit
FROM energy_readings
WHERE meter_key IS NOT NULL
GROUP BY meter_key
HAVING count(usage_kwh) >= 20
