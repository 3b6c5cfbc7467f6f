SELECT category, liked, count(*) AS like_count, avg(spent) AS avg_watch_time,
       row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST, liked) AS like_rank
FROM $view_rows
WHERE regexp_full_match(liked, ' *[+]?0*1 *')
GROUP BY category, liked
