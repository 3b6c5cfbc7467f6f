-- Each weather message as strict JSON, or null. A bare None, True or False becomes ["bare!"].
WITH tokens AS (
    SELECT *, regexp_extract_all(
        decode(msg_value), '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.') AS tokens
    FROM weather_messages
), rewritten AS (
    SELECT *, array_to_string(list_transform(tokens, lambda token: CASE
        WHEN token[1] = '"' OR length(token) = 1 THEN token
        WHEN token[1] = '''' THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
        ELSE regexp_replace(token, 'None|True|False', '["bare!"]', 'g') END), '') AS text
    FROM tokens
)
SELECT msg_partition, msg_offset, msg_timestamp, decode(msg_value) AS payload,
       floor(epoch(msg_timestamp))::BIGINT AS arrival,
       decode(msg_key) AS city_key,
       CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS reply,
       contains(text, '["bare!"]') AS has_bare_literal
FROM rewritten
