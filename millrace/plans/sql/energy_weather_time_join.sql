SELECT * EXCLUDE (read_time)
FROM energy_readings JOIN weather_readings ON read_time = localtime_epoch
