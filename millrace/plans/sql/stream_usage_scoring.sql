WITH line AS (
    SELECT regr_slope(usage_kwh, temp_f) AS slope, regr_intercept(usage_kwh, temp_f) AS intercept
    FROM $city_pairs
    HAVING count(DISTINCT temp_f) > 1
)
SELECT msg_partition, msg_offset, localtime_epoch, temp_f,
       intercept + slope * temp_f::DOUBLE AS predicted_usage
FROM $usable_polls LEFT JOIN line ON true
WHERE city_key = 'Veltara Korvesh'
