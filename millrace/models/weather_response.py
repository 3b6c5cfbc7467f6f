"""Regressions of usage on the hourly weather in each meter's city."""

import operator
from datetime import date
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.analytics.own_city import (
    CITY_HOUR_KEYS,
    cooling_degrees,
    heating_degrees,
    compute_hourly_means,
    group_readings_by_city_hour,
    is_non_constant,
    join_hourly_weather,
)
from millrace.functions.clock import epoch_day, day_start_epoch
from millrace.operators.frames import filter_not_null, create_literal_df
from millrace.operators.least_squares import compute_moments_by_group

_REGRESSION_SCHEMA = """
    train_count bigint, test_count bigint, intercept double, heating_coef double,
    cooling_coef double, humidity_coef double, wind_coef double, test_mse double, test_r2 double
"""
_VALIDATION_SCHEMA = """
    degree int, fold int, train_count bigint, test_count bigint, test_mse double,
    mean_mse double, is_best boolean
"""


def fit_lines_per_meter(
    readings: DataFrame, polls: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Fit a linear regression of usage on temperature per meter; null if either is constant."""
    valid_df = filter_not_null(readings, "meter_key", "usage_kwh").drop("user_id")
    has_variance = is_non_constant("temp_f") & is_non_constant("usage_kwh")
    agg_funcs = {"slope": F.regr_slope, "intercept": F.regr_intercept, "r2": F.regr_r2}
    agg_exprs = [
        F.when(has_variance, func("usage_kwh", "temp_f")).alias(name)
        for name, func in agg_funcs.items()
    ]
    return (
        join_hourly_weather(valid_df, compute_hourly_means(polls, "temp_f"))
        .groupBy("meter_key")
        .agg(F.count("*").alias("reading_count"), *agg_exprs)
        .filter(F.col("reading_count") >= min_readings)
    )


def fit_weather_regression(
    readings: DataFrame, polls: DataFrame, test_start: date
) -> DataFrame:
    """Regress usage on heating, cooling, humidity and wind, holding out data from ``test_start`` on."""
    stats_df = _aggregate_by_city_hour(
        readings, polls, "temp_f", "humidity", "wind_kph"
    ).withColumns(
        {
            "heating": heating_degrees("temp_f"),
            "cooling": cooling_degrees("temp_f"),
            "is_train": F.col("hour_start") < day_start_epoch(test_start),
        }
    )
    features = ["heating", "cooling", "humidity", "wind_kph"]
    moments_by_split = compute_moments_by_group(stats_df, "is_train", features, "usage")
    train = moments_by_split[True]
    test = moments_by_split[False]
    model = train.fit()
    params = (
        [model.intercept, *model.coefficients]
        if model
        else [None] * (1 + len(features))
    )
    row = (train.count, test.count, *params, test.mse(model), test.r2(model))
    return create_literal_df(readings.sparkSession, [row], _REGRESSION_SCHEMA)


def cross_validate_degrees(
    readings: DataFrame, polls: DataFrame, max_degree: int = 2, num_folds: int = 5
) -> DataFrame:
    """Cross-validate polynomial fits on temperature, assigning whole days to folds round-robin."""
    powers = {f"power_{n}": F.pow("temp_f", n) for n in range(1, max_degree + 1)}
    stats_df = _aggregate_by_city_hour(readings, polls, "temp_f").withColumns(
        {**powers, "fold": F.pmod(epoch_day("hour_start"), num_folds)}
    )
    fold_moments = compute_moments_by_group(stats_df, "fold", list(powers), "usage")
    test_moments = {
        fold: fold_moments[fold]
        for fold in range(num_folds)
        if fold_moments[fold].count
    }
    train_moments = {
        fold: reduce(
            operator.add,
            (fold_moments[other] for other in range(num_folds) if other != fold),
        )
        for fold in test_moments
    }
    mse_by_degree = {
        degree: {
            fold: test.mse(train_moments[fold].fit(degree))
            for fold, test in test_moments.items()
        }
        for degree in range(max_degree + 1)
    }
    mean_mse_by_degree = {
        degree: fmean(valid_mses)
        for degree, mse_by_fold in mse_by_degree.items()
        if (valid_mses := [mse for mse in mse_by_fold.values() if mse is not None])
    }
    best_degree = _select_best_degree(mean_mse_by_degree)
    rows = [
        (degree, fold, train_moments[fold].count, test_moments[fold].count, mse)
        + (mean_mse_by_degree.get(degree), degree == best_degree)
        for degree, mse_by_fold in mse_by_degree.items()
        for fold, mse in mse_by_fold.items()
    ]
    return create_literal_df(readings.sparkSession, rows, _VALIDATION_SCHEMA)


def _aggregate_by_city_hour(
    readings: DataFrame, polls: DataFrame, *weather_cols: str
) -> DataFrame:
    """Aggregate readings to one weighted row per city and hour, since they share the same weather."""
    usage_df = group_readings_by_city_hour(filter_not_null(readings, "usage_kwh")).agg(
        F.count("*").alias("weight"),
        F.avg("usage_kwh").alias("usage"),
        F.var_pop("usage_kwh").alias("usage_variance"),
    )
    return usage_df.join(compute_hourly_means(polls, *weather_cols), CITY_HOUR_KEYS)


def _select_best_degree(mse_by_degree: dict[int, float]) -> int | None:
    """Return the lowest degree whose MSE is within floating-point tolerance of the minimum."""
    if not mse_by_degree:
        return None
    threshold = (
        min(mse_by_degree.values()) + 1e-13 * mse_by_degree[min(mse_by_degree)] + 1e-28
    )
    return min(degree for degree, mse in mse_by_degree.items() if mse <= threshold)
