WITH usages AS (
    SELECT meter_location AS city_name, hour_start, count(*) AS readings,
           count(DISTINCT meter_key) AS meter_keys, sum(usage_kwh) AS total_usage
    FROM $reading_hours
    GROUP BY ALL
), weather AS (
    SELECT city_name, hour_start, count(*) AS polls, avg(temp_f) AS avg_temp_f,
           avg(humidity) AS avg_humidity
    FROM $poll_hours
    GROUP BY ALL
)
SELECT city_name, hour_start, coalesce(readings, 0) AS reading_count,
       coalesce(meter_keys, 0) AS meter_count, total_usage, coalesce(polls, 0) AS poll_count,
       avg_temp_f, avg_humidity
FROM usages FULL JOIN weather USING (city_name, hour_start)
WHERE city_name IS NOT NULL AND hour_start IS NOT NULL
