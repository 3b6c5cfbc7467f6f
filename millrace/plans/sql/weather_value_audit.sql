SELECT city_key, count(*) AS row_count, count(*) - count(temp_f) AS missing_temp,
       count(*) FILTER (abs(temp_f - (1.8 * temp_c + 32)) > 0.5) AS temp_mismatch,
       count(*) FILTER (abs(wind_kph - 1.609344 * wind_mph) > 0.5) AS wind_mismatch,
       count(*) FILTER (abs(pressure_mb - 33.8639 * pressure_in) > 1) AS pressure_mismatch,
       count(*) FILTER (
           least(humidity, cloud, wind_degree) < 0 OR greatest(humidity, cloud) > 100
           OR wind_degree > 360) AS out_of_range
FROM weather_readings
GROUP BY city_key
