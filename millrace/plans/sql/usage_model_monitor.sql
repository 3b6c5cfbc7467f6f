WITH line AS (
    SELECT regr_slope(usage_kwh, temp_f) AS slope, regr_intercept(usage_kwh, temp_f) AS intercept,
           var_pop(usage_kwh) - slope * covar_pop(usage_kwh, temp_f) AS train_mse
    FROM $city_pairs
    HAVING count(DISTINCT temp_f) > 1
), pairs AS (
    SELECT DATE '1970-01-01' + floor(read_time / 86400)::INTEGER AS usage_day,
           usage_kwh::DOUBLE AS usage, intercept + slope * temp_f::DOUBLE AS prediction, train_mse
    FROM $energy_rows JOIN $usable_polls ON read_time = localtime_epoch LEFT JOIN line ON true
    WHERE city_key = 'Veltara Korvesh' AND usage_kwh IS NOT NULL
)
SELECT usage_day, count(*) AS pair_count, avg(usage) AS mean_usage,
       avg(prediction) AS mean_prediction, avg((usage - prediction) ^ 2) AS mse,
       any_value(train_mse) AS train_mse
FROM pairs
GROUP BY usage_day
