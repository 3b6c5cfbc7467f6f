WITH usages AS (
    SELECT meter_location AS city_name, hour_start, avg(usage_kwh) AS mean_usage
    FROM $reading_hours
    WHERE usage_kwh IS NOT NULL
    GROUP BY ALL
), levels AS (
    SELECT city_name, hour_start, measure, avg(level) AS mean_level
    FROM $poll_hours
    UNPIVOT (level FOR measure IN (temp_f, feelslike_f, humidity, wind_kph, pressure_in, cloud))
    GROUP BY ALL
)
SELECT city_name, measure, count(*) AS hour_count,
       CASE WHEN max(mean_usage) - min(mean_usage) >= 0.000001
             AND max(mean_level) - min(mean_level) >= 0.000001
            THEN corr(mean_usage, mean_level) END AS correlation
FROM usages JOIN levels USING (city_name, hour_start)
GROUP BY ALL
