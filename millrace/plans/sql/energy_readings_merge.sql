WITH winners AS (
    SELECT meter_key, read_time::BIGINT AS read_time, usage_kwh::DOUBLE AS usage_kwh, user_id,
           meter_location
    FROM $energy_rows
    WHERE meter_key IS NOT NULL AND read_time IS NOT NULL AND usage_kwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_key, read_time
        ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT *, 'kept' AS origin FROM energy_readings ANTI JOIN winners USING (meter_key, read_time)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN energy_readings USING (meter_key, read_time)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN energy_readings USING (meter_key, read_time)
