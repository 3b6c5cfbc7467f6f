WITH limits AS (
    SELECT meter_key, avg(usage_kwh) + 4 * stddev_samp(usage_kwh) AS usage_limit
    FROM energy_readings
    GROUP BY meter_key
    HAVING count(usage_kwh) >= 20
)
SELECT msg_partition, msg_offset, meter_key, read_time, usage_kwh, usage_limit
FROM $energy_rows JOIN limits USING (meter_key)
WHERE usage_kwh::DOUBLE > usage_limit
