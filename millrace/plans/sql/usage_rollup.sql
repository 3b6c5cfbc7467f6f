SELECT CASE grouping(meter_location, usage_day)
           WHEN 0 THEN 'location_day' WHEN 1 THEN 'location' WHEN 2 THEN 'day' ELSE 'all'
       END AS grain,
       meter_location, usage_day, count(*) AS reading_count,
       count(DISTINCT meter_key) AS meter_count, sum(usage_kwh) AS total_usage
FROM $reading_hours
GROUP BY CUBE (meter_location, usage_day)
