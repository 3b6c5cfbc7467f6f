WITH readings AS (
    SELECT row_number() OVER () AS reading_no, * FROM energy_readings
)
SELECT meter_location, count(DISTINCT reading_no) AS reading_count,
       count(DISTINCT reading_no) FILTER (localtime_epoch IS NOT NULL) AS any_city_matches,
       count(DISTINCT reading_no) FILTER (city_name = meter_location) AS own_city_matches,
       count(localtime_epoch) AS joined_rows
FROM readings LEFT JOIN weather_readings ON read_time = localtime_epoch
GROUP BY meter_location
