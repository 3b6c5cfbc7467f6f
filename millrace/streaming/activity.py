"""Gap-based viewer sessionization and meter outage detection.

A late message can merge two sessions or split an outage at any time, so neither can be finalized
by a watermark. Instead, each key's first and last event times are stored per time slot, with the
slot width equal to the gap threshold. A longer gap cannot fit inside a slot, so all such gaps
appear between consecutive slots, and even a hot key has only a few rows per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.analytics.views import (
    is_like,
    select_views_with_valid_time,
    parse_watch_seconds,
)
from millrace.functions.clock import HOUR, MINUTE
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null
from millrace.operators.sequences import with_run_number
from millrace.sources.payloads import parse_energy, parse_watch
from millrace.sources.topics import Topic
from millrace.sources.versioned import KeyedTable, day_partition
from millrace.streaming.runtime import upsert_aggregates

SESSION_GAP = 30 * MINUTE
OUTAGE_GAP = 6 * HOUR

_VIEWER_SLOTS_SCHEMA = """
    user_key string, slot long, session_start long, session_end long,
    view_count long, likes long, watch_seconds double
"""
_METER_SLOTS_SCHEMA = "meter_key string, slot long, first_seen long, last_seen long"


def start_sessions(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start aggregating the watch topic by viewer and time slot."""
    views = filter_not_null(parse_watch(topic.subscribe(spark, progress)), "user_key")
    epoch_seconds = F.floor("view_time")
    slots = select_views_with_valid_time(
        views, "user_key", "liked", "watch_time"
    ).select(
        "user_key",
        floor_to(epoch_seconds, SESSION_GAP).alias("slot"),
        epoch_seconds.alias("session_start"),
        epoch_seconds.alias("session_end"),
        F.lit(1).alias("view_count"),
        F.when(is_like(), 1).otherwise(0).alias("likes"),
        parse_watch_seconds().alias("watch_seconds"),
    )
    return upsert_aggregates(
        slots, _get_viewer_slots_table(spark, folder), progress, every
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sessions, including open ones. A gap over ``SESSION_GAP`` starts a new session."""
    slots = with_run_number(
        _get_viewer_slots_table(spark, folder).read(),
        ["user_key"],
        "slot",
        lambda lag: F.col("session_start") - lag("session_end") <= SESSION_GAP,
        "session",
    )
    return _merge_sessions(slots, "session").drop("session")


def start_outage_watch(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start tracking meter heartbeats. Any message with a key and an event time is a heartbeat."""
    required_columns = ("meter_key", "read_time")
    readings = filter_not_null(
        parse_energy(topic.subscribe(spark, progress), only=required_columns),
        *required_columns
    )
    slots = readings.select(
        "meter_key",
        floor_to("read_time", OUTAGE_GAP).alias("slot"),
        F.col("read_time").alias("first_seen"),
        F.col("read_time").alias("last_seen"),
    )
    return upsert_aggregates(
        slots, _get_meter_slots_table(spark, folder), progress, every
    )


def read_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps over ``OUTAGE_GAP``, measuring ongoing ones to the latest time across all meters."""
    table = _get_meter_slots_table(spark, folder)
    max_event_time = table.read_uncombined().agg(F.max("last_seen")).scalar()
    next_seen = F.lead("first_seen").over(
        Window.partitionBy("meter_key").orderBy("slot")
    )
    return (
        table.read()
        .select("meter_key", "last_seen", next_seen.alias("back_at"))
        .withColumn(
            "silent_seconds", F.coalesce("back_at", max_event_time) - F.col("last_seen")
        )
        .filter(F.col("silent_seconds") > OUTAGE_GAP)
    )


def _get_viewer_slots_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, folder, _VIEWER_SLOTS_SCHEMA, _merge_sessions, day_partition("slot")
    )


def _merge_sessions(slots: DataFrame, stretch: str = "slot") -> DataFrame:
    return slots.groupBy("user_key", stretch).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("view_count").alias("view_count"),
        F.sum("likes").alias("likes"),
        F.sum("watch_seconds").alias("watch_seconds"),
    )


def _get_meter_slots_table(spark: SparkSession, folder: str) -> KeyedTable:
    def merge_slots(slots: DataFrame) -> DataFrame:
        return slots.groupBy("meter_key", "slot").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    return KeyedTable(
        spark, folder, _METER_SLOTS_SCHEMA, merge_slots, day_partition("slot")
    )
