WITH zones AS (
    SELECT city_name, tz_id
    FROM weather_readings
    WHERE tz_id IS NOT NULL
    GROUP BY city_name, tz_id
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY count(*) DESC, tz_id) = 1
), clocks AS (
    SELECT meter_location, usage_kwh, timezone(tz_id, to_timestamp(read_time)) AS local_clock
    FROM energy_readings JOIN zones ON meter_location = city_name
    WHERE read_time IS NOT NULL AND usage_kwh IS NOT NULL
      AND tz_id IN (SELECT name FROM pg_timezone_names())
)
SELECT meter_location, isodow(local_clock) >= 6 AS is_weekend,
       hour(local_clock)::INTEGER AS local_hour, count(*) AS reading_count,
       avg(usage_kwh) AS avg_usage
FROM clocks
GROUP BY ALL
