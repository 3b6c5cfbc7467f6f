"""Meter readings joined with the weather in each meter's city.

Readings match weather polls on ``meter_location = city_name``. Where possible, both sides are
pre-aggregated by hour or day before the join.
"""

import zoneinfo

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from millrace.functions.clock import (
    HOUR,
    MINUTE,
    hour_of_day,
    is_weekend,
    to_local_seconds,
    utc_day,
)
from millrace.functions.numbers import as_column, floor_to
from millrace.operators.frames import filter_not_null, create_literal_df
from millrace.operators.joins import lookup_join
from millrace.operators.median import summarize
from millrace.operators.timeline import as_of_join, interpolate

CITY_HOUR_KEYS = ["meter_location", "hour_start"]
MEASURES = ("temp_f", "feelslike_f", "humidity", "wind_kph", "pressure_in", "cloud")

# The outdoor temperature at which a home needs neither heating nor cooling.
BALANCE_POINT_F = 65.0

# A series whose range (max - min) is below this tolerance is treated as constant.
MIN_SPAN = 1e-6

# Since 1973, all time zone offsets and offset transitions are aligned to whole minutes.
_WHOLE_MINUTE_OFFSETS_SINCE = 94_694_400


def group_readings_by_city_hour(readings: DataFrame) -> GroupedData:
    """Group readings by ``CITY_HOUR_KEYS``."""
    return filter_not_null(readings, "meter_location", "read_time").groupBy(
        "meter_location", floor_to("read_time", HOUR).alias("hour_start")
    )


def group_polls_by_city_hour(polls: DataFrame) -> GroupedData:
    """Group weather polls by ``CITY_HOUR_KEYS``."""
    return _key_polls_by_location(polls).groupBy(
        "meter_location", floor_to("localtime_epoch", HOUR).alias("hour_start")
    )


def compute_hourly_means(polls: DataFrame, *measures: str) -> DataFrame:
    """Average each measure by ``CITY_HOUR_KEYS``, dropping groups where any mean is null."""
    return filter_not_null(
        group_polls_by_city_hour(polls).agg(
            *(F.avg(name).alias(name) for name in measures)
        ),
        *measures,
    )


def join_hourly_weather(readings: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Inner join readings with ``hourly_weather`` on ``CITY_HOUR_KEYS``."""
    hour_start = floor_to("read_time", HOUR)
    keyed_readings = filter_not_null(
        readings, "meter_location", "read_time"
    ).withColumn("hour_start", hour_start)
    return lookup_join(keyed_readings, hourly_weather, CITY_HOUR_KEYS)


def heating_degrees(temp_f: Column | str) -> Column:
    """Return the degrees below the balance point, floored at zero."""
    return F.greatest(BALANCE_POINT_F - as_column(temp_f), F.lit(0.0))


def cooling_degrees(temp_f: Column | str) -> Column:
    """Return the degrees above the balance point, floored at zero."""
    return F.greatest(as_column(temp_f) - BALANCE_POINT_F, F.lit(0.0))


def is_non_constant(column: str) -> Column:
    """Return an aggregate that is true if the column's range is at least ``MIN_SPAN``."""
    return F.max(column) - F.min(column) >= MIN_SPAN


def get_max_temp_per_second(polls: DataFrame) -> DataFrame:
    """Return the maximum ``temp_f`` per ``meter_location`` and ``weather_time``."""
    return _group_polls_by_city_second(polls).agg(F.max("temp_f").alias("temp_f"))


def asof_join_temperature(
    readings: DataFrame, temperatures: DataFrame, max_age: int
) -> DataFrame:
    """As-of join the latest ``get_max_temp_per_second`` row at most ``max_age`` seconds old."""
    return as_of_join(
        readings,
        temperatures,
        key="meter_location",
        row_time="read_time",
        point_time="weather_time",
        max_age=max_age,
    )


def with_latest_weather(
    readings: DataFrame, polls: DataFrame, max_age: int = HOUR
) -> DataFrame:
    """Add the time and temperature of the city's latest poll within ``max_age``, or nulls."""
    return asof_join_temperature(
        readings.drop("user_id"), get_max_temp_per_second(polls), max_age
    )


def interpolate_temperature(
    readings: DataFrame, polls: DataFrame, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Add the temperature interpolated between the city's previous and next polls, or null."""
    return interpolate(
        readings.drop("user_id"),
        _group_polls_by_city_second(polls).agg(F.avg("temp_f").alias("temp_f")),
        key="meter_location",
        row_time="read_time",
        point_time="weather_time",
        value="temp_f",
        max_gap=max_gap,
    )


def compute_hourly_summary(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Summarize usage and weather for every city and hour that has a reading, a poll or both."""
    usage = group_readings_by_city_hour(readings).agg(
        F.count("*").alias("reading_count"),
        F.count_distinct("meter_key").alias("meter_count"),
        F.sum("usage_kwh").alias("total_usage"),
    )
    weather = group_polls_by_city_hour(polls).agg(
        F.count("*").alias("poll_count"),
        F.avg("temp_f").alias("avg_temp_f"),
        F.avg("humidity").alias("avg_humidity"),
    )
    return (
        usage.join(weather, CITY_HOUR_KEYS, "full")
        .fillna(0, ["reading_count", "meter_count", "poll_count"])
        .withColumnRenamed("meter_location", "city_name")
    )


def aggregate_usage_by_temperature_band(
    readings: DataFrame, polls: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute mean, exact median and maximum usage per city and band of hourly max temperature."""
    hourly_bands = group_polls_by_city_hour(filter_not_null(polls, "temp_f")).agg(
        floor_to(F.max("temp_f"), band_degrees).alias("band_low")
    )
    valid_readings = filter_not_null(readings, "usage_kwh").select(
        "meter_location", "read_time", "usage_kwh"
    )
    group_keys = ["meter_location", "band_low"]
    band_stats = summarize(
        join_hourly_weather(valid_readings, hourly_bands), group_keys, "usage_kwh"
    )
    return band_stats.toDF(
        *group_keys, "reading_count", "avg_usage", "median_usage", "max_usage"
    )


def compute_usage_correlations(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly mean usage with each of ``MEASURES``, per city."""
    usage = group_readings_by_city_hour(filter_not_null(readings, "usage_kwh")).agg(
        F.avg("usage_kwh").alias("usage")
    )
    weather = group_polls_by_city_hour(polls).agg(
        *(F.avg(name).alias(name) for name in MEASURES)
    )
    hourly_measures = usage.join(weather, CITY_HOUR_KEYS).unpivot(
        ["meter_location", "usage"], list(MEASURES), "measure", "level"
    )
    stddev_product = F.stddev_pop("usage") * F.stddev_pop("level")
    correlation = F.try_divide(F.covar_pop("usage", "level"), stddev_product)
    return (
        filter_not_null(hourly_measures, "level")
        .groupBy(F.col("meter_location").alias("city_name"), "measure")
        .agg(
            F.count("*").alias("hour_count"),
            F.when(
                is_non_constant("usage") & is_non_constant("level"), correlation
            ).alias("correlation"),
        )
    )


def compute_degree_days(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute daily usage and degree days per city, based on the day's midrange temperature."""
    weather = (
        _key_polls_by_location(filter_not_null(polls, "temp_f"))
        .groupBy("meter_location", utc_day("localtime_epoch").alias("usage_day"))
        .agg(F.round((F.min("temp_f") + F.max("temp_f")) / 2, 2).alias("mid_temp_f"))
        .withColumn("heating_degrees", heating_degrees("mid_temp_f"))
        .withColumn("cooling_degrees", cooling_degrees("mid_temp_f"))
    )
    usage = (
        filter_not_null(readings, "meter_location", "read_time", "usage_kwh")
        .groupBy("meter_location", utc_day("read_time").alias("usage_day"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("meter_key").alias("meter_count"),
            F.sum("usage_kwh").alias("total_usage"),
        )
    )
    daily = weather.join(usage, ["meter_location", "usage_day"])
    return daily.withColumnRenamed("meter_location", "city_name")


def compute_local_load_profile(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute mean usage per city and local hour, separately for weekdays and weekends."""
    read_time = F.col("read_time")
    time_bucket = F.when(
        read_time >= _WHOLE_MINUTE_OFFSETS_SINCE, floor_to(read_time, MINUTE)
    ).otherwise(read_time)
    bucketed_usage = (
        filter_not_null(readings, "meter_location", "read_time", "usage_kwh")
        .groupBy("meter_location", time_bucket.alias("moment"))
        .agg(F.count("*").alias("readings"), F.sum("usage_kwh").alias("usage"))
    )
    local_time = to_local_seconds("moment", "tz_id")
    return (
        lookup_join(bucketed_usage, _get_city_time_zones(polls), ["meter_location"])
        .withColumns(
            {
                "is_weekend": is_weekend(local_time),
                "local_hour": hour_of_day(local_time),
            }
        )
        .groupBy("meter_location", "is_weekend", "local_hour")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("usage") / F.sum("readings")).alias("avg_usage"),
        )
    )


def _key_polls_by_location(polls: DataFrame) -> DataFrame:
    valid_polls = filter_not_null(polls, "city_name", "localtime_epoch")
    return valid_polls.withColumnRenamed("city_name", "meter_location")


def _group_polls_by_city_second(polls: DataFrame) -> GroupedData:
    return _key_polls_by_location(filter_not_null(polls, "temp_f")).groupBy(
        "meter_location", F.col("localtime_epoch").alias("weather_time")
    )


def _get_city_time_zones(polls: DataFrame) -> DataFrame:
    """Return each city's most frequent time zone, dropping cities where it is unsupported."""
    city_zones = (
        filter_not_null(polls, "city_name", "tz_id")
        .groupBy("city_name", "tz_id")
        .count()
        .groupBy(F.col("city_name").alias("meter_location"))
        .agg(F.min(F.struct(-F.col("count"), "tz_id"))["tz_id"].alias("tz_id"))
    )
    return city_zones.join(
        F.broadcast(_get_supported_time_zones(polls.sparkSession)), "tz_id", "left_semi"
    )


def _get_supported_time_zones(spark: SparkSession) -> DataFrame:
    """Return the roughly 600 IANA time zones Spark supports; any other name would fail the job."""
    zone_id = spark._jvm.java.time.ZoneId
    jvm_zone_sets = (zone_id.getAvailableZoneIds(), zone_id.SHORT_IDS.keySet())
    jvm_zones = " ".join(
        spark._jvm.String.join(" ", names) for names in jvm_zone_sets
    ).split()
    supported_zones = zoneinfo.available_timezones().intersection(jvm_zones)
    return create_literal_df(
        spark, ([name] for name in sorted(supported_zones)), "tz_id string"
    )
