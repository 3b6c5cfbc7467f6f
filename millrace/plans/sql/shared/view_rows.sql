-- Each landed view, with its time and watch time also as numbers.
WITH fields AS (
    SELECT *, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS decimal_number
    FROM watch_events
)
SELECT * EXCLUDE (decimal_number),
       CASE WHEN regexp_full_match(trim(event_time, ' '), decimal_number)
             AND try_cast(event_time AS DOUBLE) >= 0 AND try_cast(event_time AS DOUBLE) < 2147483648
            THEN try_cast(event_time AS DOUBLE) END AS view_time,
       CASE WHEN regexp_full_match(trim(watch_time, ' '), decimal_number)
             AND isfinite(try_cast(watch_time AS DOUBLE))
            THEN try_cast(watch_time AS DOUBLE) END AS spent
FROM fields
