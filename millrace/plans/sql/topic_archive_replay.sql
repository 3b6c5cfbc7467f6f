WITH messages AS (
    SELECT 'watch' AS feed, * FROM watch_messages
    UNION ALL SELECT 'energy', * FROM energy_messages
    UNION ALL SELECT 'weather', * FROM weather_messages
)
SELECT feed, DATE '1970-01-01' + floor(epoch(msg_timestamp) / 86400)::INTEGER AS arrival_day,
       msg_partition, count(*) AS message_count, count(msg_key) AS keyed_count,
       count(msg_value) AS valued_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT
           AS total_bytes
FROM messages
GROUP BY ALL
