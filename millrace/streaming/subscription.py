"""Subscribe to multiple topics and track message counts and offsets per partition."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.analytics.topic_health import union_feeds
from millrace.sources.topics import Topic
from millrace.sources.versioned import KeyedTable
from millrace.streaming.runtime import upsert_aggregates

_KEY_COLUMNS = ("feed", "topic", "msg_partition")
_SCHEMA = """
    feed string, topic string, msg_partition long, message_count long,
    first_offset long, last_offset long
"""


def start_subscription(
    spark: SparkSession,
    topics: Mapping[str, Topic],
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Consume ``topics`` (keyed by feed name) and count the messages in each partition."""
    messages = union_feeds(
        {feed: topic.subscribe(spark, progress) for feed, topic in topics.items()}
    )
    message_stats = messages.selectExpr(
        *_KEY_COLUMNS,
        "1 AS message_count",
        "msg_offset AS first_offset",
        "msg_offset AS last_offset"
    )
    return upsert_aggregates(message_stats, _get_table(spark, folder), progress, every)


def read_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """Return message stats per partition, with the number of offsets skipped due to expiry."""
    skipped_offsets = F.expr("last_offset - first_offset + 1 - message_count")
    return (
        _get_table(spark, folder).read().withColumn("skipped_offsets", skipped_offsets)
    )


def _get_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, _SCHEMA, _merge_message_stats)


def _merge_message_stats(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*_KEY_COLUMNS).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
