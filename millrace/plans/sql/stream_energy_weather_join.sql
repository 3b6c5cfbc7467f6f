SELECT meter_key, read_time, usage_kwh, meter_location, temp_f
FROM $energy_rows AS reading JOIN $usable_polls AS poll ON read_time = localtime_epoch
WHERE city_key = 'Veltara Korvesh'
  AND reading.arrival - read_time <= 3600 AND poll.arrival - localtime_epoch <= 3600
