"""Forecast each city's mean hourly usage.

The forecast is a baseline per city and hour of day, multiplied by a temperature-dependent factor.
The factor is fitted on data pooled across cities, so it is reliable for cities with few meters.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.analytics.own_city import (
    CITY_HOUR_KEYS,
    cooling_degrees,
    heating_degrees,
    compute_hourly_means,
    group_readings_by_city_hour,
)
from millrace.functions.clock import hour_of_day, day_start_epoch
from millrace.operators.frames import filter_not_null
from millrace.operators.least_squares import compute_moments
from millrace.sources.workspace import materialize

_FEATURES = ("heating", "cooling")


@dataclass(frozen=True)
class ClipLimits:
    """Clipping bounds that limit the effect of a faulty thermometer or meter on the forecast."""

    degrees: float = 60.0
    relative_usage: float = 4.0
    log_factor: float = 3.0


def forecast_hourly_usage(
    readings: DataFrame,
    polls: DataFrame,
    start_date: date,
    clip_limits: ClipLimits = ClipLimits(),
) -> DataFrame:
    """Predict hourly usage per city from ``start_date`` on, training only on earlier readings."""
    usage = group_readings_by_city_hour(filter_not_null(readings, "usage_kwh")).agg(
        F.avg("usage_kwh").alias("actual_usage")
    )
    is_train = F.col("hour_start") < day_start_epoch(start_date)
    hourly_features = materialize(
        usage.join(compute_hourly_means(polls, "temp_f"), CITY_HOUR_KEYS).withColumns(
            {
                "hour": hour_of_day("hour_start"),
                "past_usage": F.when(is_train, F.col("actual_usage")),
                "heating": _clip(heating_degrees("temp_f"), clip_limits.degrees),
                "cooling": _clip(cooling_degrees("temp_f"), clip_limits.degrees),
            }
        )
    )
    weather_factor = _fit_weather_factor(hourly_features.filter(is_train), clip_limits)
    normalized_usage = F.avg(F.col("past_usage") / weather_factor)
    baseline = F.coalesce(
        normalized_usage.over(Window.partitionBy("meter_location", "hour")),
        normalized_usage.over(Window.partitionBy("meter_location")),
    )
    return (
        filter_not_null(
            hourly_features.withColumn("predicted_usage", baseline * weather_factor),
            "predicted_usage",
        )
        .filter(~is_train)
        .select(*CITY_HOUR_KEYS, "temp_f", "actual_usage", "predicted_usage")
    )


def _fit_weather_factor(train_df: DataFrame, clip_limits: ClipLimits) -> Column:
    """Fit the weather factor by ridge regression of relative usage on heating and cooling degrees.

    Within each city and hour of day, usage is divided by its mean and the features are centred.
    """
    city_hour_window = Window.partitionBy("meter_location", "hour")
    mean_usage = F.avg("past_usage").over(city_hour_window)
    relative_usage = _clip(
        F.try_divide("past_usage", mean_usage), clip_limits.relative_usage
    )
    deviations = train_df.select(
        F.lit(1).alias("weight"),
        F.when(mean_usage > 0, relative_usage).alias("relative"),
        *(
            (F.col(name) - F.avg(name).over(city_hour_window)).alias(name)
            for name in _FEATURES
        ),
    )
    coefficients = compute_moments(
        filter_not_null(deviations, "relative"), _FEATURES, "relative"
    ).ridge(penalty=0.01)
    exponent = sum(
        F.col(name) * coef for name, coef in zip(_FEATURES, coefficients, strict=True)
    )
    return F.exp(_clip(exponent, clip_limits.log_factor))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
