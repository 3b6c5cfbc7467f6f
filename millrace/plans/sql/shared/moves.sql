-- Each distinct view's category, and that of the same viewer's next view if there is one.
WITH steps AS (
    SELECT DISTINCT user_key, view_time, category
    FROM $view_rows
    WHERE user_key IS NOT NULL AND category <> '' AND view_time IS NOT NULL
)
SELECT category AS from_category,
       lead(category) OVER (PARTITION BY user_key ORDER BY view_time, category) AS to_category
FROM steps
