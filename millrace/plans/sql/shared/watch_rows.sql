-- The fields of each watch message, with its time and watch time also as numbers.
WITH fields AS (
    SELECT decode(msg_key) AS user_key, string_split(decode(msg_value), ',') AS field,
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS decimal_number
    FROM watch_messages
)
SELECT user_key, field[1] AS event_time, field[2] AS category, field[3] AS watch_time,
       field[4] AS liked,
       CASE WHEN regexp_full_match(trim(field[1], ' '), decimal_number)
             AND try_cast(field[1] AS DOUBLE) >= 0 AND try_cast(field[1] AS DOUBLE) < 2147483648
            THEN try_cast(field[1] AS DOUBLE) END AS view_time,
       CASE WHEN regexp_full_match(trim(field[3], ' '), decimal_number)
             AND isfinite(try_cast(field[3] AS DOUBLE))
            THEN try_cast(field[3] AS DOUBLE) END AS spent
FROM fields
