-- The typed fields of each meter message, with its place in the topic and second of arrival.
WITH fields AS (
    SELECT *, string_split(decode(msg_value), ',') AS field,
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS decimal_number
    FROM energy_messages
)
SELECT msg_partition, msg_offset, msg_timestamp, decode(msg_value) AS payload,
       floor(epoch(msg_timestamp))::BIGINT AS arrival,
       decode(msg_key) AS meter_key,
       CASE WHEN regexp_full_match(field[1], ' *[+-]?[0-9]+ *')
            THEN try_cast(field[1] AS INTEGER) END AS read_time,
       CASE WHEN regexp_full_match(trim(field[3], ' '), decimal_number)
             AND isfinite(try_cast(field[3] AS FLOAT))
            THEN try_cast(field[3] AS FLOAT) END AS usage_kwh,
       CASE WHEN regexp_full_match(field[2], ' *[+-]?[0-9]+ *')
            THEN try_cast(field[2] AS BIGINT) END AS user_id,
       field[4] AS meter_location
FROM fields
