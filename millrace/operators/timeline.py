"""As-of joins and linear interpolation against keyed time series.

The series is converted to non-overlapping intervals, and each interval is exploded into every time
bucket it overlaps. The lookup then becomes an equi-join in which a row is compared only with the
intervals in its bucket and matches at most one. The input rows are never sorted or grouped.

``points`` must have one row per key and second, with non-null keys and timestamps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import DAY
from millrace.functions.numbers import floor_to
from millrace.operators.joins import lookup_join
from millrace.operators.sequences import with_next_value

_BUCKET_SECONDS = 300


def as_of_join(
    rows: DataFrame,
    points: DataFrame,
    *,
    key: str,
    row_time: str,
    point_time: str,
    max_age: int,
) -> DataFrame:
    """Left-join each row to the latest point for its key that is 0 to ``max_age`` seconds old."""
    point_ts = F.col(point_time).cast("long")
    with_next_df = with_next_value(
        points, [key], [point_time], floor_to(point_ts, DAY), point_ts, "_next"
    )
    intervals_df = with_next_df.withColumn(
        "_until", F.least(F.col("_next") - 1, point_ts + max_age)
    ).drop("_next")
    return _join_intervals(rows, intervals_df, key, row_time, point_time)


def interpolate(
    rows: DataFrame,
    points: DataFrame,
    *,
    key: str,
    row_time: str,
    point_time: str,
    value: str,
    max_gap: int,
) -> DataFrame:
    """Add ``value`` by linear interpolation between the surrounding points for each row's key.

    An exact timestamp match takes that point's value. Otherwise the value is null unless there are
    points on both sides, at most ``max_gap`` seconds apart.
    """
    point_ts = F.col(point_time).cast("long")
    point = F.struct(point_ts.alias("time"), F.col(value).alias("value"))
    with_next_df = with_next_value(
        points, [key], [point_time], floor_to(point_ts, DAY), point, "_next"
    )
    gap = F.col("_next.time") - point_ts
    intervals_df = with_next_df.select(
        key,
        point_time,
        value,
        F.when(gap <= max_gap, F.col("_next.time") - 1)
        .otherwise(point_ts)
        .alias("_until"),
        ((F.col("_next.value") - F.col(value)) / gap).alias("_slope"),
    )
    elapsed = F.col(row_time) - point_ts
    delta = F.when(elapsed > 0, F.col("_slope") * elapsed).otherwise(0.0)
    joined_df = _join_intervals(rows, intervals_df, key, row_time, point_time)
    return joined_df.select(*rows.columns, (F.col(value) + delta).alias(value))


def _join_intervals(
    rows: DataFrame, intervals_df: DataFrame, key: str, time_col: str, start_col: str
) -> DataFrame:
    """Left-join each row to the interval [``start_col``, ``_until``] containing its timestamp."""
    buckets = F.sequence(
        floor_to(start_col, _BUCKET_SECONDS), F.col("_until"), F.lit(_BUCKET_SECONDS)
    )
    joined_df = lookup_join(
        rows.withColumn("_slot", floor_to(time_col, _BUCKET_SECONDS)),
        intervals_df.withColumn("_slot", F.explode(buckets)),
        [key, "_slot"],
        "left",
        F.col(time_col).between(F.col(start_col), F.col("_until")),
    )
    return joined_df.drop("_slot", "_until")
