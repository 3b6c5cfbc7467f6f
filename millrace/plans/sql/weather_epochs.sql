SELECT localtime_epoch FROM weather_readings
