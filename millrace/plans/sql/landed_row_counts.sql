SELECT 'watch_events' AS table_name, count(*) AS row_count, count(user_key) AS keyed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_events)) AS distinct_rows
FROM watch_events
UNION ALL
SELECT 'energy_readings', count(*), count(meter_key),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM energy_readings))
FROM energy_readings
UNION ALL
SELECT 'weather_readings', count(*), count(city_key),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_readings))
FROM weather_readings
