"""Usage per location in five-minute tumbling event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import MINUTE
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null
from millrace.sources.payloads import parse_energy
from millrace.sources.topics import Topic
from millrace.sources.versioned import KeyedTable, hour_partition
from millrace.streaming.lateness import arrived_within
from millrace.streaming.runtime import upsert_aggregates

_WINDOW_SECONDS = 5 * MINUTE
_SCHEMA = """
    meter_location string, window_start long, reading_count long,
    total_usage double, max_usage double
"""


def start_usage_windows(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
    max_delay: int = 10 * MINUTE,
) -> StreamingQuery:
    """Aggregate complete readings that reached the broker within ``max_delay`` into windows.

    Lateness is determined from each message's own timestamps rather than a watermark, so a
    lagging consumer or a replay produces the same totals.
    """
    readings = parse_energy(topic.subscribe(spark, progress), "msg_timestamp")
    usage = F.col("usage_kwh").cast("double")
    windows = (
        filter_not_null(readings, "usage_kwh", "meter_location")
        .filter(arrived_within("read_time", max_delay))
        .select(
            "meter_location",
            floor_to("read_time", _WINDOW_SECONDS).alias("window_start"),
            F.lit(1).alias("reading_count"),
            usage.alias("total_usage"),
            usage.alias("max_usage"),
        )
    )
    return upsert_aggregates(windows, windows_table(spark, folder), progress, every)


def windows_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores one row per location and window.

    Each batch rewrites only the affected hourly partitions.
    """
    return KeyedTable(
        spark,
        folder,
        _SCHEMA,
        _merge_window_aggregates,
        hour_partition("window_start"),
        max_writes=1,
    )


def _merge_window_aggregates(windows: DataFrame) -> DataFrame:
    return windows.groupBy("meter_location", "window_start").agg(
        F.sum("reading_count").alias("reading_count"),
        F.sum("total_usage").alias("total_usage"),
        F.max("max_usage").alias("max_usage"),
    )
