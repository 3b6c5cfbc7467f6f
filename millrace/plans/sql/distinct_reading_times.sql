SELECT DISTINCT read_time FROM energy_readings
