WITH members AS (
    SELECT file_name, record, unnest(list_distinct(json_keys(record))) AS field_name
    FROM $line_records
)
SELECT field_name,
       CASE json_type(record -> field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           ELSE lower(json_type(record -> field_name))
       END AS value_kind,
       count(*) AS line_count, min(file_name) AS first_file
FROM members
GROUP BY ALL
