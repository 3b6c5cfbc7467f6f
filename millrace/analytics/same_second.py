"""Meter readings joined with weather polls on the exact second, regardless of meter location."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.analytics.weather import filter_by_city
from millrace.functions.clock import day_label, is_on_day, time_label
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import Lookup, skew_aware_join, lookup_join
from millrace.operators.ordering import with_exclusive_prefix_sum
from millrace.sources.workspace import materialize

_CITY_SECOND_KEYS = ["meter_location", "read_time"]


def join_by_second(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Inner join readings and polls on timestamp, keeping the join key as ``read_time``."""
    keyed_polls = filter_not_null(polls, "localtime_epoch").withColumnRenamed(
        "localtime_epoch", "read_time"
    )
    return skew_aware_join(
        filter_not_null(readings, "read_time"), keyed_polls, ["read_time"]
    )


def join_all_columns(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Join on timestamp and return all columns, with the join key once as ``localtime_epoch``."""
    pairs = join_by_second(readings, polls).withColumnRenamed(
        "read_time", "localtime_epoch"
    )
    return pairs.select(*readings.drop("read_time").columns, *polls.columns)


def build_labelled_pairs(
    readings: DataFrame, polls: DataFrame, city_key: str
) -> DataFrame:
    """Return distinct pairs of readings and one city's polls, with temperature and chart labels.

    Deduplicating each input is equivalent to deduplicating the much larger join output.
    """
    label_cols = {
        "time_label": time_label("read_time", twelve_hour=True),
        "time_label_24h": time_label("read_time", twelve_hour=False),
        "day_label": day_label("read_time"),
    }
    labelled_polls = materialize(
        _deduplicate_city_polls(polls, city_key).withColumns(label_cols)
    )
    weather_lookup = Lookup.measure(labelled_polls, ["read_time"])
    return weather_lookup.join(
        weather_lookup.narrow(filter_not_null(readings, "read_time")).distinct()
    )


def build_day_series(
    readings: DataFrame, polls: DataFrame, city_key: str, day: date
) -> DataFrame:
    """Return one day of ``build_labelled_pairs``, numbered by time, meter, usage and temperature.

    Only the readings are sorted. Each produces one point per poll in the same second, so a pair's
    number is derived from a prefix sum over the readings and the poll's index within its second.
    """
    same_second_window = Window.partitionBy("read_time")
    day_polls = _deduplicate_city_polls(
        polls.filter(is_on_day("localtime_epoch", day)), city_key
    ).select(
        "*",
        time_label("read_time", twelve_hour=True).alias("time_label"),
        F.count("*").over(same_second_window).alias("polls"),
        (F.row_number().over(same_second_window.orderBy("temp_f")) - 1).alias(
            "poll_place"
        ),
    )
    weather_lookup = Lookup.measure(materialize(day_polls), ["read_time"])
    poll_counts = weather_lookup.rows.filter("poll_place = 0").select(
        "read_time", "polls"
    )
    poll_count_lookup = replace(weather_lookup, rows=poll_counts, most_per_key=1)

    sort_cols = ["read_time", "meter_key", "usage_kwh"]
    matched_readings = poll_count_lookup.join(
        readings.filter(is_on_day("read_time", day))
    ).distinct()
    readings_with_offsets = with_exclusive_prefix_sum(
        matched_readings.select(*sort_cols, "polls"), sort_cols, "polls"
    )
    point_no = F.expr("total_before + poll_place * tie_count + tie_place + 1").alias(
        "point_no"
    )
    return weather_lookup.join(readings_with_offsets).select(
        point_no, "read_time", "time_label", "meter_key", "usage_kwh", "temp_f"
    )


def get_earliest_rows(df: DataFrame, time_col: str, limit: int) -> DataFrame:
    """Return the earliest ``limit`` rows, breaking ties deterministically on all other columns.

    A first pass over just the time column finds the cutoff, so the scan can skip later rows.
    """
    (cutoff,) = (
        filter_not_null(df, time_col)
        .select(time_col)
        .orderBy(time_col)
        .limit(limit)
        .agg(F.max(time_col))
        .first()
    )
    return (
        df.filter(F.col(time_col) <= F.lit(cutoff))
        .orderBy(*_get_sort_columns(df, time_col))
        .limit(limit)
    )


def get_earliest_readings(readings: DataFrame, limit: int = 500) -> DataFrame:
    """Return the earliest readings, numbered from 1."""
    row_no = F.row_number().over(
        Window.orderBy(*_get_sort_columns(readings, "read_time"))
    )
    return get_earliest_rows(readings, "read_time", limit).select(
        row_no.alias("row_no"), "*"
    )


def preview_join(
    readings: DataFrame, polls: DataFrame, city_key: str, limit: int = 500
) -> DataFrame:
    """Join the earliest rows of both tables. The city filter is applied after the limit."""
    earliest_polls = filter_by_city(
        get_earliest_rows(polls, "localtime_epoch", limit), city_key
    ).distinct()
    return (
        get_earliest_rows(readings, "read_time", limit)
        .distinct()
        .join(earliest_polls, F.col("read_time") == F.col("localtime_epoch"))
        .select(*readings.columns, "temp_f")
    )


def count_matched_readings_by_location(
    readings: DataFrame, polls: DataFrame
) -> DataFrame:
    """Count the readings per location whose timestamp matches a poll from any city."""
    matched_counts = lookup_join(
        _count_readings_per_second(readings),
        _count_polls_per_second(polls),
        ["read_time"],
    )
    return matched_counts.groupBy("meter_location").agg(
        F.sum("readings").alias("matched_readings")
    )


def compute_join_coverage(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Count matched readings and join output rows per location without running the full join."""
    poll_keys = (
        filter_not_null(polls, "city_name", "localtime_epoch")
        .selectExpr(
            "city_name AS meter_location", "localtime_epoch AS read_time", "true AS own"
        )
        .distinct()
    )
    reading_counts = _count_readings_per_second(readings).join(
        poll_keys, _CITY_SECOND_KEYS, "left"
    )
    return (
        lookup_join(
            reading_counts, _count_polls_per_second(polls), ["read_time"], "left"
        )
        .groupBy("meter_location")
        .agg(
            F.sum("readings").alias("reading_count"),
            F.expr("sum(if(polls > 0, readings, 0))").alias("any_city_matches"),
            F.expr("sum(if(own, readings, 0))").alias("own_city_matches"),
            F.expr("sum(readings * coalesce(polls, 0))").alias("joined_rows"),
        )
    )


def prepare_join_inputs(
    readings: DataFrame, polls: DataFrame, city_key: str
) -> tuple[DataFrame, DataFrame]:
    """Return readings with usage and one city's polls with temperature, keyed by ``read_time``."""
    city_polls = filter_not_null(
        filter_by_city(polls, city_key), "localtime_epoch", "temp_f"
    )
    return (
        filter_not_null(readings, "read_time", "usage_kwh"),
        city_polls.withColumnRenamed("localtime_epoch", "read_time"),
    )


def _deduplicate_city_polls(polls: DataFrame, city_key: str) -> DataFrame:
    distinct_polls = filter_not_null(
        filter_by_city(polls, city_key), "localtime_epoch"
    ).distinct()
    return distinct_polls.selectExpr("localtime_epoch AS read_time", "temp_f")


def _get_sort_columns(df: DataFrame, time_col: str) -> list[str]:
    return [time_col, *(column for column in df.columns if column != time_col)]


def _count_readings_per_second(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_CITY_SECOND_KEYS).agg(F.count("*").alias("readings"))


def _count_polls_per_second(polls: DataFrame) -> DataFrame:
    polls_by_second = filter_not_null(polls, "localtime_epoch").groupBy(
        F.col("localtime_epoch").alias("read_time")
    )
    return polls_by_second.agg(F.count("*").alias("polls"))
