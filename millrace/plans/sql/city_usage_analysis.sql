WITH pairs AS (
    SELECT DISTINCT *, make_timestamp(read_time * 1000000) AS moment
    FROM energy_readings JOIN weather_readings ON read_time = localtime_epoch
    WHERE city_key = 'Veltara Korvesh'
)
SELECT meter_key, read_time, usage_kwh, user_id, meter_location, temp_f,
       strftime(moment, '%Y-%m-%d %I-%M-%S') AS time_label,
       strftime(moment, '%Y-%m-%d %H-%M-%S') AS time_label_24h,
       strftime(moment, '%m-%d') AS day_label
FROM pairs
