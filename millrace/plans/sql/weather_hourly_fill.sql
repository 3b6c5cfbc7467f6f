WITH polled AS (
    SELECT city_key, hour_start, count(*) AS polls, avg(temp_f) AS temp_f
    FROM $poll_hours
    WHERE city_key IS NOT NULL AND localtime_epoch IS NOT NULL AND temp_f IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT city_key, unnest(generate_series(min(hour_start), max(hour_start), 3600)) AS hour_start
    FROM polled
    GROUP BY city_key
)
SELECT grid.city_key, grid.hour_start,
       if(grid.hour_start = polled.hour_start, polls, 0) AS poll_count, temp_f,
       (grid.hour_start - polled.hour_start) // 3600 AS hours_stale
FROM grid
ASOF JOIN polled ON grid.city_key = polled.city_key AND grid.hour_start >= polled.hour_start
