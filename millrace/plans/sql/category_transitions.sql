SELECT from_category, to_category, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability
FROM $moves
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
