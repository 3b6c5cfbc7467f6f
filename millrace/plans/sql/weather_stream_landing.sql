SELECT * FROM $weather_rows
