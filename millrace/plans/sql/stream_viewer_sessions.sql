WITH views AS (
    SELECT *, floor(view_time)::BIGINT AS moment
    FROM $watch_rows
    WHERE user_key IS NOT NULL AND view_time IS NOT NULL
), pauses AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY user_key ORDER BY moment) AS pause FROM views
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_key ORDER BY moment) AS sitting
    FROM pauses
)
SELECT user_key, min(moment) AS session_start, max(moment) AS session_end, count(*) AS view_count,
       count(*) FILTER (liked = '1') AS likes, sum(spent) AS watch_seconds
FROM numbered
GROUP BY user_key, sitting
