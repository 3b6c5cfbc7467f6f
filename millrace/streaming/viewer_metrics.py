"""Mean watch time, views and likes per viewer and category, updated from the watch topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.analytics.views import is_like, parse_watch_seconds
from millrace.sources.payloads import parse_watch
from millrace.sources.topics import Topic
from millrace.sources.versioned import IdempotencyKey, KeyedTable
from millrace.streaming.runtime import for_each_batch

_KEY_COLUMNS = ("user_key", "category")
_TOTALS_SCHEMA = """
    user_key string, category string, watch_sum double, watch_count long,
    total_viewed long, likes long
"""


def start_metrics(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
    on_batch: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Maintain metrics for every viewer and category in the topic; groups never expire.

    Each batch upserts its totals into the table, which is the only state. ``on_batch`` then
    receives the complete, sorted metrics as a lazily evaluated DataFrame.
    """
    table = _get_totals_table(spark, folder)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.add(table.combine(batch_df), idempotency_key)
        if on_batch:
            on_batch(read_metrics(spark, folder))

    views = parse_watch(topic.subscribe(spark, progress))
    return for_each_batch(_to_partial_totals(views), process_batch, progress, every)


def start_console_metrics(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the viewer metrics and print the first rows after every batch."""
    return start_metrics(
        spark,
        topic,
        folder,
        progress,
        every,
        lambda metrics: metrics.show(truncate=False),
    )


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete metrics as of the last batch, sorted by viewer and category."""
    return read_lifetime_metrics(spark, folder).orderBy(*_KEY_COLUMNS)


def start_lifetime_metrics(
    spark: SparkSession,
    topic: Topic,
    history: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Backfill the metrics from ``history`` once, then update them with the topic's views."""
    table = _get_totals_table(spark, folder)
    table.add(table.combine(_to_partial_totals(history)), IdempotencyKey("history"))
    return start_metrics(spark, topic, folder, progress, every)


def read_lifetime_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unsorted metrics for the topic, including any backfilled history."""
    avg_watch_time = F.try_divide("watch_sum", "watch_count").alias("avg_watch_time")
    return (
        _get_totals_table(spark, folder)
        .read()
        .select(*_KEY_COLUMNS, avg_watch_time, "total_viewed", "likes")
    )


def _get_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*_KEY_COLUMNS).agg(
            *(F.sum(c).alias(c) for c in df.drop(*_KEY_COLUMNS).columns)
        )

    return KeyedTable(spark, folder, _TOTALS_SCHEMA, merge_totals)


def _to_partial_totals(views: DataFrame) -> DataFrame:
    return views.withColumn("watch_sum", parse_watch_seconds()).select(
        *_KEY_COLUMNS,
        "watch_sum",
        F.isnotnull("watch_sum").cast("long").alias("watch_count"),
        F.lit(1).alias("total_viewed"),
        F.when(is_like(), 1).otherwise(0).alias("likes"),
    )
