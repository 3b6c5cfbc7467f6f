WITH daily AS (
    SELECT category, DATE '1970-01-01' + floor(view_time / 86400)::INTEGER AS view_day,
           count(*) AS view_count, count(DISTINCT user_key) AS viewer_count,
           count(*) FILTER (liked = '1') AS likes, avg(spent) AS avg_watch_time
    FROM $view_rows
    WHERE category <> '' AND view_time IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       today.view_count / sum(today.view_count) OVER (PARTITION BY today.view_day) AS day_share,
       today.view_count - coalesce(yesterday.view_count, 0) AS view_change
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.category = today.category AND yesterday.view_day = today.view_day - 1
