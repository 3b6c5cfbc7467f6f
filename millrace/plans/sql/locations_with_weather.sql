SELECT meter_location, count(*) AS matched_readings
FROM energy_readings
WHERE read_time IN (SELECT localtime_epoch FROM weather_readings)
GROUP BY ALL
