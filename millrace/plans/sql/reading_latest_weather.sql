WITH points AS (
    SELECT city_name, localtime_epoch, max(temp_f) AS warmest
    FROM weather_readings
    WHERE temp_f IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY ALL
)
SELECT meter_key, read_time, usage_kwh, meter_location,
       CASE WHEN read_time - localtime_epoch <= 3600 THEN localtime_epoch END AS weather_time,
       CASE WHEN read_time - localtime_epoch <= 3600 THEN warmest END AS temp_f
FROM energy_readings
ASOF LEFT JOIN points ON meter_location = city_name AND read_time >= localtime_epoch
