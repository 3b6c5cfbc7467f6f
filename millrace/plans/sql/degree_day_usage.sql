WITH days AS (
    SELECT city_name, weather_day, round((min(temp_f) + max(temp_f)) / 2, 2) AS mid_temp_f
    FROM $poll_hours
    WHERE temp_f IS NOT NULL
    GROUP BY ALL
)
SELECT city_name, usage_day, mid_temp_f, greatest(65 - mid_temp_f, 0) AS heating_degrees,
       greatest(mid_temp_f - 65, 0) AS cooling_degrees, count(*) AS reading_count,
       count(DISTINCT meter_key) AS meter_count, sum(usage_kwh) AS total_usage
FROM $reading_hours JOIN days ON meter_location = city_name AND usage_day = weather_day
WHERE usage_kwh IS NOT NULL
GROUP BY ALL
