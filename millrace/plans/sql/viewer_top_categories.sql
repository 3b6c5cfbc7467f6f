WITH metrics AS (
    SELECT user_key, category, count(*) AS total_viewed, count(*) FILTER (liked = '1') AS likes
    FROM watch_events
    WHERE user_key IS NOT NULL AND category <> ''
    GROUP BY ALL
)
SELECT user_key,
       row_number() OVER (
           PARTITION BY user_key ORDER BY likes DESC, total_viewed DESC, category
       )::INTEGER AS category_rank,
       category, total_viewed, likes,
       total_viewed / sum(total_viewed) OVER (PARTITION BY user_key) AS view_share
FROM metrics
QUALIFY category_rank <= 3
