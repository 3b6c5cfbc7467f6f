"""Archive raw messages by arrival date and replay them as topics, one day at a time."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from millrace.analytics.topic_health import union_feeds
from millrace.functions.clock import utc_day
from millrace.schemas import MESSAGES, make_struct_type
from millrace.sources import files
from millrace.sources.payloads import MESSAGE_ID_COLUMNS
from millrace.sources.topics import FolderTopic, Topic
from millrace.sources.versioned import KeyedTable
from millrace.streaming.runtime import StreamGroup, upsert_aggregates, append_to_folder

_ARCHIVE_SCHEMA = StructType([*MESSAGES, *make_struct_type(arrival_day=DateType())])
_KEY_COLUMNS = ("feed", "arrival_day", "msg_partition")
_COUNT_COLUMNS = ("message_count", "keyed_count", "valued_count")
_MESSAGE_STATS_SCHEMA = """
    feed string, arrival_day date, msg_partition long, message_count long, keyed_count long,
    valued_count long, first_offset long, last_offset long, total_bytes long
"""


def start_archiving(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a topic's raw messages to a folder partitioned by arrival date."""
    messages = topic.subscribe(spark, progress).withColumn(
        "arrival_day", _arrival_day()
    )
    return append_to_folder(
        messages, folder, progress, every, partition_by="arrival_day"
    )


@dataclass(frozen=True)
class Replay:
    """Replays an ``archive`` to a ``topic`` that consumers read instead of the broker's topic."""

    spark: SparkSession
    archive: str
    topic: FolderTopic

    def waiting_days(self) -> set[date]:
        """Return the dates with archived messages that have not yet been replayed to the topic."""
        files.make_dirs(self.spark, self.topic.path)
        archived_counts = self._archived().groupBy("arrival_day").count()
        replayed_counts = self.topic.read(self.spark).groupBy(_arrival_day()).count()
        return {day for day, _ in archived_counts.subtract(replayed_counts).collect()}

    def send(self, day: date) -> None:
        """Replay one day's messages idempotently, skipping those already in the topic."""
        messages = self._archived().filter(F.col("arrival_day") == day)
        day_topic = FolderTopic(f"{self.topic.path}/{day}")
        if files.exists(self.spark, day_topic.path):
            messages = messages.join(
                day_topic.read(self.spark), list(MESSAGE_ID_COLUMNS), "left_anti"
            )
        messages.select(*MESSAGES.names).write.mode("append").parquet(day_topic.path)

    def _archived(self) -> DataFrame:
        return self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(self.archive)


def replay_days(consumers: StreamGroup, *replays: Replay) -> None:
    """Replay pending days in ascending order, letting running consumers catch up before each."""
    pending_days = [replay.waiting_days() for replay in replays]
    for day in sorted(set().union(*pending_days)):
        consumers.catch_up()
        for replay, days in zip(replays, pending_days):
            if day in days:
                replay.send(day)
    consumers.catch_up()


def replay_archive(spark: SparkSession, archive: str, folder: str) -> None:
    """Replay an archive, oldest day first, to a folder that any job can consume as a topic."""
    replay_days(StreamGroup(), Replay(spark, archive, FolderTopic(folder)))


def archive_and_replay(
    spark: SparkSession, topics: Mapping[str, Topic], folder: str
) -> DataFrame:
    """Archive and replay ``topics`` (keyed by feed name) and return stats on delivered messages."""
    replays = {
        feed: Replay(
            spark, f"{folder}/archive/{feed}", FolderTopic(f"{folder}/replay/{feed}")
        )
        for feed in topics
    }
    with StreamGroup() as archivers:
        for feed, replay in replays.items():
            checkpoint_dir = f"{folder}/progress/{feed}"
            archivers.add(
                start_archiving(spark, topics[feed], replay.archive, checkpoint_dir)
            )
            files.make_dirs(spark, replay.topic.path)
        archivers.wait()

    stats_table = KeyedTable(
        spark, f"{folder}/tally", _MESSAGE_STATS_SCHEMA, _merge_message_stats
    )
    checkpoint_dir = f"{folder}/progress/tally"
    replay_streams = {
        feed: replay.topic.subscribe(spark, checkpoint_dir)
        for feed, replay in replays.items()
    }
    with StreamGroup() as consumers:
        consumers.add(
            upsert_aggregates(
                _to_message_stats(replay_streams),
                stats_table,
                checkpoint_dir,
                "50 milliseconds",
            )
        )
        replay_days(consumers, *replays.values())
    return stats_table.read()


def _arrival_day() -> Column:
    return utc_day(F.unix_seconds("msg_timestamp")).alias("arrival_day")


def _to_message_stats(feeds: Mapping[str, DataFrame]) -> DataFrame:
    byte_sizes = [
        F.zeroifnull(F.octet_length(column)) for column in ("msg_key", "msg_value")
    ]
    return union_feeds(feeds).select(
        "feed",
        _arrival_day(),
        "msg_partition",
        F.lit(1).alias("message_count"),
        F.isnotnull("msg_key").cast("int").alias("keyed_count"),
        F.isnotnull("msg_value").cast("int").alias("valued_count"),
        F.col("msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("last_offset"),
        sum(byte_sizes).alias("total_bytes"),
    )


def _merge_message_stats(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("total_bytes").alias("total_bytes"),
    )
