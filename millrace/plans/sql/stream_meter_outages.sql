WITH signs AS (
    SELECT DISTINCT meter_key, read_time::BIGINT AS last_seen
    FROM $energy_rows
    WHERE meter_key IS NOT NULL AND read_time IS NOT NULL
)
SELECT meter_key, last_seen,
       lead(last_seen) OVER (PARTITION BY meter_key ORDER BY last_seen) AS back_at,
       coalesce(back_at, max(last_seen) OVER ()) - last_seen AS silent_seconds
FROM signs
QUALIFY silent_seconds > 21600
