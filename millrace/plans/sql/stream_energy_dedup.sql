SELECT DISTINCT meter_key, read_time, usage_kwh, user_id, meter_location
FROM $energy_rows
WHERE arrival - read_time <= 21600
