SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_value'
            WHEN coalesce(meter_key, '') = '' THEN 'no_key'
            WHEN len(string_split(payload, ',')) < 4 THEN 'too_few_fields'
            WHEN read_time IS NULL THEN 'bad_time'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN usage_kwh IS NULL OR try_cast(split_part(payload, ',', 3) AS DOUBLE) < 0
                THEN 'bad_usage'
            WHEN meter_key <> user_id::VARCHAR THEN 'key_mismatch'
            ELSE 'ok' END AS verdict
FROM $energy_rows
