SELECT message.city_key,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_value'
            WHEN reply IS NULL OR has_bare_literal THEN 'malformed'
            WHEN json_type(reply -> 'location') IS DISTINCT FROM 'OBJECT' THEN 'service_error'
            WHEN usable.temp_f IS NULL THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       count(*) AS message_count, min(message.arrival) AS first_seen,
       max(message.arrival) AS last_seen
FROM $weather_replies AS message
LEFT JOIN $usable_polls AS usable USING (msg_partition, msg_offset)
GROUP BY ALL
