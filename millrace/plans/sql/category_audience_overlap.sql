WITH fans AS (
    SELECT user_key, category, count(*) OVER (PARTITION BY category) AS fan_count
    FROM watch_events
    WHERE user_key IS NOT NULL AND category <> '' AND liked = '1'
    GROUP BY user_key, category
)
SELECT a.category AS category_a, b.category AS category_b, a.fan_count AS fans_a,
       b.fan_count AS fans_b, count(*) AS shared_fans,
       count(*) / (a.fan_count + b.fan_count - count(*)) AS jaccard
FROM fans AS a JOIN fans AS b ON a.user_key = b.user_key AND a.category < b.category
GROUP BY category_a, category_b, fans_a, fans_b
