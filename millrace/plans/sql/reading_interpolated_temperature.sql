WITH points AS (
    SELECT city_name, localtime_epoch AS moment, avg(temp_f) AS level
    FROM weather_readings
    WHERE temp_f IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY ALL
)
SELECT meter_key, read_time, usage_kwh, meter_location,
       CASE WHEN earlier.moment = read_time THEN earlier.level
            WHEN later.moment - earlier.moment <= 7200
            THEN earlier.level + (later.level - earlier.level) * (read_time - earlier.moment)
                               / (later.moment - earlier.moment) END AS temp_f
FROM energy_readings
ASOF LEFT JOIN points AS earlier
    ON meter_location = earlier.city_name AND read_time >= earlier.moment
ASOF LEFT JOIN points AS later ON meter_location = later.city_name AND read_time <= later.moment
