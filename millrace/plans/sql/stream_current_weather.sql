SELECT city_key, localtime_epoch, temp_f, humidity, pressure_in,
       count(*) OVER (PARTITION BY city_key) AS poll_count
FROM $usable_polls
WHERE city_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city_key
    ORDER BY localtime_epoch DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
