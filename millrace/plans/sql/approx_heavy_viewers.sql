SELECT decode(msg_key) AS user_key, count(*) AS message_estimate,
       (SELECT count(msg_key) FROM watch_messages) AS total_messages
FROM watch_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
HAVING 200 * count(*) >= (SELECT count(msg_key) FROM watch_messages)
