WITH hours AS (
    SELECT city_name AS meter_location, hour_start, avg(temp_f) AS temp_f
    FROM $poll_hours
    GROUP BY ALL
), fits AS (
    SELECT meter_key, count(*) AS reading_count,
           least(max(temp_f) - min(temp_f), max(usage_kwh) - min(usage_kwh)) >= 0.000001 AS defined,
           regr_slope(usage_kwh, temp_f) AS slope, regr_intercept(usage_kwh, temp_f) AS intercept,
           regr_r2(usage_kwh, temp_f) AS r2
    FROM $reading_hours JOIN hours USING (meter_location, hour_start)
    WHERE meter_key IS NOT NULL AND usage_kwh IS NOT NULL AND temp_f IS NOT NULL
    GROUP BY meter_key
)
SELECT meter_key, reading_count, if(defined, slope, NULL) AS slope,
       if(defined, intercept, NULL) AS intercept, if(defined, r2, NULL) AS r2
FROM fits
WHERE reading_count >= 10
