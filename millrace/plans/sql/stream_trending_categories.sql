SELECT (floor(view_time / 900)::BIGINT - back) * 900 AS window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category)::INTEGER
           AS trend_rank,
       category, count(*) AS view_count, count(*) FILTER (liked = '1') AS likes
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM $watch_rows)
WHERE category <> '' AND view_time IS NOT NULL
GROUP BY window_start, category
QUALIFY trend_rank <= 3
