-- The archived lines that are JSON objects, with their typed fields.
WITH objects AS (
    SELECT file_name, line_no, try_cast(line_text AS JSON) AS record FROM energy_lines
)
SELECT *, record ->> 'key' AS meter_key,
       CASE WHEN json_type(record -> 'time') LIKE '%BIGINT'
            THEN try_cast(record ->> 'time' AS BIGINT) END AS read_time,
       try_cast((record -> 'usage')::VARCHAR AS DOUBLE) AS usage_kwh,
       CASE WHEN json_type(record -> 'userId') LIKE '%BIGINT'
            THEN try_cast(record ->> 'userId' AS BIGINT) END AS user_id,
       record ->> 'location' AS meter_location
FROM objects
WHERE json_type(record) = 'OBJECT'
