WITH readings AS (
    SELECT read_time AS reading_first, * FROM energy_readings WHERE read_time IS NOT NULL
    ORDER BY ALL NULLS FIRST LIMIT 500
), polls AS (
    SELECT localtime_epoch AS poll_first, * FROM weather_readings WHERE localtime_epoch IS NOT NULL
    ORDER BY ALL NULLS FIRST LIMIT 500
)
SELECT meter_key, read_time, usage_kwh, user_id, meter_location, temp_f
FROM (SELECT DISTINCT * FROM readings JOIN polls ON read_time = localtime_epoch)
WHERE city_key = 'Veltara Korvesh'
