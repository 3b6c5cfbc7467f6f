"""Maintain a table of each city's current weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.frames import filter_not_null
from millrace.sources.payloads import MESSAGE_ID_COLUMNS, parse_valid_polls
from millrace.sources.topics import Topic
from millrace.sources.versioned import KeyedTable
from millrace.streaming.runtime import upsert_aggregates

_ARRIVAL_COLUMNS = ("msg_timestamp", *MESSAGE_ID_COLUMNS)
_POLL_COLUMNS = (
    "localtime_epoch",
    *_ARRIVAL_COLUMNS,
    "temp_f",
    "humidity",
    "pressure_in",
)
_SCHEMA = """
    city_key string, localtime_epoch int, msg_timestamp timestamp, msg_partition long,
    msg_offset long, temp_f float, humidity float, pressure_in float, poll_count long
"""


def start_current_weather(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each city's latest valid poll by event time, breaking ties by arrival order."""
    polls = parse_valid_polls(
        filter_not_null(topic.subscribe(spark, progress), "msg_key"), *_ARRIVAL_COLUMNS
    )
    updates = polls.select("city_key", *_POLL_COLUMNS, F.lit(1).alias("poll_count"))
    return upsert_aggregates(updates, _get_table(spark, folder), progress, every)


def read_current_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest poll and the number of valid polls for each city."""
    return _get_table(spark, folder).read().drop(*_ARRIVAL_COLUMNS)


def _get_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, _SCHEMA, _get_latest_polls, max_writes=1)


def _get_latest_polls(polls: DataFrame) -> DataFrame:
    return (
        polls.groupBy("city_key")
        .agg(
            F.max(F.struct(*_POLL_COLUMNS)).alias("poll"),
            F.sum("poll_count").alias("poll_count"),
        )
        .select("city_key", "poll.*", "poll_count")
    )
