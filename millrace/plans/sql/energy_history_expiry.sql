SELECT 'daily' AS tier, meter_key, epoch(usage_day)::BIGINT AS read_time,
       sum(usage_kwh) AS usage_kwh, user_id, meter_location, count(*) AS reading_count
FROM $reading_hours
WHERE usage_day < DATE '2022-11-16'
GROUP BY meter_key, usage_day, user_id, meter_location
UNION ALL
SELECT 'raw', meter_key, read_time, usage_kwh, user_id, meter_location, 1
FROM $reading_hours
WHERE usage_day IS NULL OR usage_day >= DATE '2022-11-16'
