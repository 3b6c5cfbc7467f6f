WITH active AS (
    SELECT DISTINCT user_key, DATE '1970-01-01' + floor(view_time / 86400)::INTEGER AS view_day
    FROM $view_rows
    WHERE user_key IS NOT NULL AND view_time IS NOT NULL
), cohorts AS (
    SELECT user_key, min(view_day) AS cohort_day,
           count(*) OVER (PARTITION BY min(view_day)) AS cohort_size
    FROM active
    GROUP BY user_key
)
SELECT cohort_day, (view_day - cohort_day)::INTEGER AS days_since, count(*) AS active_viewers,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_key)
GROUP BY cohort_day, days_since, cohort_size
