WITH messages AS (
    SELECT feed, floor(epoch(msg_timestamp))::BIGINT AS arrival,
           try_cast(regexp_extract(
               decode(msg_value) || ',',
               '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?) *,', 1
           ) AS DOUBLE) AS own_time
    FROM (SELECT 'watch' AS feed, * FROM watch_messages
          UNION ALL SELECT 'energy', * FROM energy_messages)
), delays AS (
    SELECT feed, DATE '1970-01-01' + floor(arrival / 86400)::INTEGER AS arrival_day,
           CASE WHEN own_time >= 0 AND own_time < 2147483648
                THEN arrival - floor(own_time)::BIGINT END AS delay
    FROM messages
)
SELECT feed, arrival_day, count(*) AS message_count, count(*) - count(delay) AS untimed_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 600) AS late_count,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY feed, arrival_day
