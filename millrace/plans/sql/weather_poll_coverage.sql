WITH polled AS (
    SELECT city_key, weather_day, count(*) AS polls,
           count(DISTINCT floor(localtime_epoch / 300)) FILTER (temp_f IS NOT NULL) AS covered
    FROM $poll_hours
    WHERE city_key IS NOT NULL AND localtime_epoch IS NOT NULL
    GROUP BY city_key, weather_day
), due AS (
    SELECT city_key,
           unnest(generate_series(
               min(weather_day), (SELECT max(weather_day) FROM polled), INTERVAL 1 DAY
           ))::DATE AS weather_day
    FROM polled
    GROUP BY city_key
)
SELECT city_key, weather_day, coalesce(polls, 0) AS poll_count,
       coalesce(covered, 0) AS covered_intervals, covered_intervals / 288 AS coverage
FROM due LEFT JOIN polled USING (city_key, weather_day)
