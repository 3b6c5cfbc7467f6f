SELECT meter_location, count(*) AS reading_count, count(DISTINCT meter_key) AS meter_count,
       sum(usage_kwh) AS total_usage, avg(usage_kwh) AS avg_usage, max(usage_kwh) AS max_usage,
       sum(usage_kwh) / nullif(sum(sum(usage_kwh)) OVER (), 0) AS usage_share
FROM energy_readings
WHERE usage_kwh IS NOT NULL
GROUP BY meter_location
