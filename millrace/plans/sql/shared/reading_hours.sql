-- Each landed reading with the start of its hour and its day.
SELECT *, floor(read_time / 3600)::BIGINT * 3600 AS hour_start,
       DATE '1970-01-01' + floor(read_time / 86400)::INTEGER AS usage_day
FROM energy_readings
