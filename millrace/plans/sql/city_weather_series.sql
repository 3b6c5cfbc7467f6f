SELECT row_number() OVER (
           ORDER BY localtime_epoch, temp_f NULLS FIRST, pressure_in NULLS FIRST,
                    local_time NULLS FIRST
       ) AS point_no,
       localtime_epoch, local_time, temp_f, pressure_in
FROM weather_readings
WHERE city_key = 'Oskemund UV' AND localtime_epoch IS NOT NULL
