-- Each landed poll with the start of its hour and its day.
SELECT *, floor(localtime_epoch / 3600)::BIGINT * 3600 AS hour_start,
       DATE '1970-01-01' + floor(localtime_epoch / 86400)::INTEGER AS weather_day
FROM weather_readings
