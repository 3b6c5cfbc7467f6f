SELECT user_key, category, avg(spent) AS avg_watch_time, count(*) AS total_viewed,
       count(*) FILTER (liked = '1') AS likes
FROM $view_rows
GROUP BY ALL
