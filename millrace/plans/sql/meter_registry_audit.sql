WITH reported AS (
    SELECT user_id, count(*) AS readings,
           first(meter_location ORDER BY read_time DESC, meter_location)
               FILTER (read_time IS NOT NULL AND meter_location IS NOT NULL) AS last_location
    FROM energy_readings
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, meter_location AS listed_location, last_location,
       coalesce(readings, 0) AS reading_count,
       CASE WHEN meters.user_id IS NULL THEN 'unlisted'
            WHEN readings IS NULL THEN 'silent'
            WHEN meter_location <> last_location THEN 'moved'
            ELSE 'ok' END AS status
FROM meters FULL JOIN reported USING (user_id)
