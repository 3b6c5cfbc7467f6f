SELECT reading.msg_partition, reading.msg_offset, read_time, meter_location,
       localtime_epoch AS weather_time, temp_f
FROM $energy_rows AS reading
LEFT JOIN $usable_polls
    ON city_name = meter_location AND localtime_epoch BETWEEN read_time::BIGINT - 300 AND read_time
WHERE read_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading.msg_partition, reading.msg_offset
    ORDER BY localtime_epoch DESC, temp_f DESC) = 1
