WITH pairs AS (
    SELECT temp_f::DOUBLE AS x, usage_kwh::DOUBLE AS y
    FROM $energy_rows JOIN $usable_polls ON read_time = localtime_epoch
    WHERE city_key = 'Veltara Korvesh' AND usage_kwh IS NOT NULL
), line AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    HAVING count(DISTINCT x) > 1
)
SELECT count(*) AS pair_count, any_value(slope) AS slope, any_value(intercept) AS intercept,
       avg((y - line.intercept - line.slope * x) ^ 2) AS mse,
       CASE WHEN count(DISTINCT y) > 1 THEN 1 - mse / var_pop(y) END AS r2
FROM pairs LEFT JOIN line ON true
