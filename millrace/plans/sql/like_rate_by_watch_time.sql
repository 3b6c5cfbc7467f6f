SELECT category, least(floor(spent / 5) * 5, 30)::INTEGER AS band_low, count(*) AS view_count,
       count(*) FILTER (liked = '1') AS likes, likes / view_count AS like_rate
FROM $view_rows
WHERE category <> '' AND spent >= 0
GROUP BY category, band_low
