SELECT feed, topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets
FROM (SELECT 'watch' AS feed, * FROM watch_messages
      UNION ALL SELECT 'energy', * FROM energy_messages
      UNION ALL SELECT 'weather', * FROM weather_messages)
GROUP BY ALL
