WITH polls AS (
    SELECT *, count(wind_dir) OVER (PARTITION BY city_key, weather_day, wind_dir) AS same_direction
    FROM (SELECT DISTINCT * FROM $poll_hours)
    WHERE city_key IS NOT NULL AND localtime_epoch IS NOT NULL
)
SELECT city_key, weather_day, count(*) AS poll_count, min(temp_f) AS min_temp_f,
       max(temp_f) AS max_temp_f, avg(temp_f) AS avg_temp_f, avg(humidity) AS avg_humidity,
       max(wind_kph) AS max_wind_kph, count(*) FILTER (precip_mm > 0) AS wet_polls,
       first(wind_dir ORDER BY same_direction DESC, wind_dir) AS main_wind_dir
FROM polls
GROUP BY ALL
