SELECT feed, msg_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) - 1
           AS last_missing,
       last_missing - first_missing + 1 AS missing_count
FROM (SELECT 'watch' AS feed, * FROM watch_messages
      UNION ALL SELECT 'energy', * FROM energy_messages
      UNION ALL SELECT 'weather', * FROM weather_messages)
QUALIFY missing_count > 0
