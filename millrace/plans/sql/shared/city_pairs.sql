-- Every usage beside every temperature of the default city in the same second.
SELECT meter_key, read_time, temp_f, usage_kwh
FROM energy_readings JOIN weather_readings ON read_time = localtime_epoch
WHERE city_key = 'Veltara Korvesh' AND usage_kwh IS NOT NULL AND temp_f IS NOT NULL
