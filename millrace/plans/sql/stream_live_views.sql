SELECT 'weather' AS view_name, * FROM $weather_rows
UNION ALL BY NAME
SELECT 'viewer_metrics' AS view_name, user_key, category, avg(spent) AS avg_watch_time,
       count(*) AS total_viewed, count(*) FILTER (liked = '1') AS likes
FROM $watch_rows
GROUP BY user_key, category
