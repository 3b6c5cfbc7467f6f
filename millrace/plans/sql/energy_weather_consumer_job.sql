SELECT meter_location, count(*) AS matched_readings
FROM $energy_rows
WHERE read_time IN (SELECT localtime_epoch FROM $weather_rows)
GROUP BY ALL
