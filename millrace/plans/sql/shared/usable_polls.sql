-- The well-formed weather messages that have a time and a temperature.
WITH polls AS (
    SELECT msg_partition, msg_offset, msg_timestamp, arrival, city_key,
           reply ->> '/location/name' AS city_name,
           CASE WHEN json_type(reply -> '/location/localtime_epoch') LIKE '%BIGINT'
                THEN try_cast(reply ->> '/location/localtime_epoch' AS INTEGER)
           END AS localtime_epoch,
           try_cast((reply -> '/current/temp_f')::VARCHAR AS FLOAT) AS temp_f,
           try_cast((reply -> '/current/humidity')::VARCHAR AS FLOAT) AS humidity,
           try_cast((reply -> '/current/pressure_in')::VARCHAR AS FLOAT) AS pressure_in
    FROM $weather_replies
    WHERE NOT has_bare_literal
)
SELECT * FROM polls WHERE localtime_epoch IS NOT NULL AND temp_f IS NOT NULL
