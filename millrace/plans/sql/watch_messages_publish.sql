SELECT user_key AS msg_key,
       concat(event_time, ',', category, ',', watch_time, ',', liked) AS msg_value
FROM watch_events
WHERE len(string_split(msg_value, ',')) = 4
