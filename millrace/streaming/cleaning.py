"""Streaming validation and deduplication of the meter topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.analytics.topic_health import OK, validate_energy_messages
from millrace.functions.clock import HOUR
from millrace.operators.joins import prefilter_by_keys
from millrace.schemas import MESSAGES, PARSED_ENERGY, TEXT, make_struct_type
from millrace.sources.payloads import MESSAGE_ID_COLUMNS, parse_energy
from millrace.sources.topics import Topic
from millrace.sources.versioned import (
    IdempotencyKey,
    VersionedTable,
    hour_partition,
    collect_partition_names,
)
from millrace.sources.workspace import materialize
from millrace.streaming.lateness import arrived_within
from millrace.streaming.runtime import StreamGroup, append_to_folder, for_each_batch

_VALIDATED_SCHEMA = StructType(
    [*MESSAGES, *PARSED_ENERGY, *make_struct_type(verdict=TEXT, outcome=TEXT)]
)


def start_validation(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid messages as typed readings and quarantine invalid ones with their raw payloads.

    Both outputs are partitions of one sink, so each batch commits to both atomically.
    """
    is_valid = F.col("verdict") == OK
    routed_messages = validate_energy_messages(
        topic.subscribe(spark, progress)
    ).withColumns(
        {
            "outcome": F.when(is_valid, "accepted").otherwise("quarantine"),
            **{
                name: F.when(~is_valid, F.col(name))
                for name in ("msg_key", "msg_value")
            },
        }
    )
    return append_to_folder(
        routed_messages, folder, progress, every, partition_by="outcome"
    )


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid readings with their source partitions and offsets."""
    accepted = _read_validated_messages(spark, folder).filter("outcome = 'accepted'")
    return accepted.select(*MESSAGE_ID_COLUMNS, *PARSED_ENERGY.names)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw invalid messages with their validation result in ``verdict``."""
    return (
        _read_validated_messages(spark, folder)
        .filter("outcome = 'quarantine'")
        .select(*MESSAGES.names, "verdict")
    )


def read_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for every message, accepted or quarantined."""
    return _read_validated_messages(spark, folder).select(
        *MESSAGE_ID_COLUMNS, "verdict"
    )


def run_deduplication(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    set_aside: str,
    progress: str,
    every: str | None = None,
    max_delay: int = 6 * HOUR,
) -> DataFrame:
    """Append deduplicated readings to ``folder`` and return the resulting table.

    Messages with no event time, or more than ``max_delay`` seconds late, are written unparsed to
    the dead-letter directory ``set_aside``. Each batch is deduplicated against the stored readings
    in its hourly partitions. No state has to expire, so no readings are lost even if a topic
    partition lags by days.
    """
    messages = topic.subscribe(spark, progress)
    is_on_time = F.coalesce(arrived_within("read_time", max_delay), F.lit(False))
    messages_with_time = parse_energy(messages, *MESSAGES.names, only=["read_time"])
    rejected_messages = messages_with_time.filter(~is_on_time).drop("read_time")
    readings = (
        parse_energy(messages, "msg_timestamp").filter(is_on_time).drop("msg_timestamp")
    )
    table = distinct_readings_table(spark, folder)

    def append_new_readings(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.add(
            _filter_new_readings(materialize(batch.distinct()), table), idempotency_key
        )

    with StreamGroup() as group:
        group.add(
            for_each_batch(readings, append_new_readings, f"{progress}/kept", every)
        )
        group.add(
            append_to_folder(
                rejected_messages, set_aside, f"{progress}/set_aside", every
            )
        )
        group.wait()
    return table.read()


def distinct_readings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of deduplicated readings, partitioned by hour."""
    return VersionedTable(spark, folder, PARSED_ENERGY, hour_partition("read_time"))


def _filter_new_readings(readings: DataFrame, table: VersionedTable) -> DataFrame:
    existing = table.read(collect_partition_names(readings, table.partition))
    existing = prefilter_by_keys(existing, readings.select("read_time").distinct())
    join_conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        for name in readings.columns
    ]
    return readings.alias("new").join(
        existing.alias("old"), join_conditions, "left_anti"
    )


def _read_validated_messages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_VALIDATED_SCHEMA).parquet(folder)
