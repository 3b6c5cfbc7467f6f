"""Most viewed categories in one-hour windows that slide every 15 minutes.

Each view is counted once, in its 15-minute bucket. The four overlapping windows that contain it
are aggregated from the bucket counts at read time.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.analytics.views import has_category, is_like, select_views_with_valid_time
from millrace.functions.clock import HOUR, is_on_day
from millrace.functions.numbers import floor_to
from millrace.operators.ordering import top_n_per_group
from millrace.sources.payloads import parse_watch
from millrace.sources.topics import Topic
from millrace.sources.versioned import KeyedTable, day_partition
from millrace.streaming.runtime import upsert_aggregates

_QUARTER_HOUR_SECONDS = 900
_SCHEMA = "start long, category string, view_count long, likes long"


def start_trending(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count views and likes per category by event time, including all late-arriving views."""
    views = parse_watch(topic.subscribe(spark, progress)).filter(has_category())
    counts = select_views_with_valid_time(views, "category", "liked").select(
        floor_to("view_time", _QUARTER_HOUR_SECONDS).alias("start"),
        "category",
        F.lit(1).alias("view_count"),
        F.when(is_like(), 1).otherwise(0).alias("likes"),
    )
    return upsert_aggregates(counts, _get_table(spark, folder), progress, every)


def read_trending(
    spark: SparkSession, folder: str, count: int = 3, day: date | None = None
) -> DataFrame:
    """Return the most viewed categories per window, limited to windows starting on ``day`` if set."""
    bucket_counts = _get_table(spark, folder).read(
        [day, day + timedelta(days=1)] if day else None
    )
    window_starts = F.sequence(
        F.col("start") - (HOUR - _QUARTER_HOUR_SECONDS),
        "start",
        F.lit(_QUARTER_HOUR_SECONDS),
    )
    window_counts = _merge_counts(
        bucket_counts.withColumn("start", F.explode(window_starts))
    )
    if day:
        window_counts = window_counts.filter(is_on_day("start", day))
    top_categories = top_n_per_group(
        window_counts,
        ["start"],
        [F.desc("view_count"), "category"],
        count,
        "trend_rank",
    )
    return top_categories.selectExpr(
        "start AS window_start", "trend_rank", "category", "view_count", "likes"
    )


def _get_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, _SCHEMA, _merge_counts, day_partition("start"))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("start", "category").agg(
        F.sum("view_count").alias("view_count"), F.sum("likes").alias("likes")
    )
