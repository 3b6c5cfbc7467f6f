-- The flat row of each weather message. Members from the first bare literal on are left out.
WITH members AS (
    SELECT city_key, reply, json_keys(reply) AS names,
           list_position(list_transform(json_keys(reply),
               lambda name: contains((reply -> name)::VARCHAR, '"bare!"')), true) AS first_bare
    FROM $weather_replies
), sections AS (
    SELECT city_key,
           CASE WHEN first_bare IS NULL OR list_position(names, 'location') < first_bare
                THEN reply -> 'location' END AS place,
           CASE WHEN first_bare IS NULL OR list_position(names, 'current') < first_bare
                THEN reply -> 'current' END AS now
    FROM members
)
SELECT city_key,
       place ->> 'name' AS city_name,
       place ->> 'region' AS region_name,
       place ->> 'country' AS country,
       try_cast((place -> 'lat')::VARCHAR AS FLOAT) AS lat,
       try_cast((place -> 'lon')::VARCHAR AS FLOAT) AS lon,
       place ->> 'tz_id' AS tz_id,
       CASE WHEN json_type(place -> 'localtime_epoch') LIKE '%BIGINT'
            THEN try_cast(place ->> 'localtime_epoch' AS INTEGER) END AS localtime_epoch,
       place ->> 'localtime' AS local_time,
       try_cast((now -> 'temp_c')::VARCHAR AS FLOAT) AS temp_c,
       try_cast((now -> 'temp_f')::VARCHAR AS FLOAT) AS temp_f,
       CASE WHEN json_type(now -> 'is_day') LIKE '%BIGINT'
            THEN try_cast(now ->> 'is_day' AS INTEGER) END AS is_day,
       try_cast((now -> 'wind_mph')::VARCHAR AS FLOAT) AS wind_mph,
       try_cast((now -> 'wind_kph')::VARCHAR AS FLOAT) AS wind_kph,
       try_cast((now -> 'wind_degree')::VARCHAR AS FLOAT) AS wind_degree,
       now ->> 'wind_dir' AS wind_dir,
       try_cast((now -> 'pressure_mb')::VARCHAR AS FLOAT) AS pressure_mb,
       try_cast((now -> 'pressure_in')::VARCHAR AS FLOAT) AS pressure_in,
       try_cast((now -> 'precip_in')::VARCHAR AS FLOAT) AS precip_in,
       try_cast((now -> 'precip_mm')::VARCHAR AS FLOAT) AS precip_mm,
       try_cast((now -> 'humidity')::VARCHAR AS FLOAT) AS humidity,
       try_cast((now -> 'cloud')::VARCHAR AS FLOAT) AS cloud,
       try_cast((now -> 'feelslike_c')::VARCHAR AS FLOAT) AS feelslike_c,
       try_cast((now -> 'feelslike_f')::VARCHAR AS FLOAT) AS feelslike_f
FROM sections
