WITH pairs AS (
    SELECT DISTINCT *, strftime(make_timestamp(read_time * 1000000), '%Y-%m-%d %I-%M-%S') AS time_label
    FROM energy_readings JOIN weather_readings ON read_time = localtime_epoch
    WHERE city_key = 'Veltara Korvesh'
)
SELECT row_number() OVER (
           ORDER BY read_time, meter_key NULLS FIRST, usage_kwh NULLS FIRST, temp_f NULLS FIRST
       ) AS point_no,
       read_time, time_label, meter_key, usage_kwh, temp_f
FROM pairs
WHERE time_label LIKE '2022-11-06%'
