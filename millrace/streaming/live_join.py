"""Streaming join of the energy topic and one city's weather polls on the epoch second.

Both sides are stored in tables partitioned by event time, and each micro-batch is joined against
only the matching partitions. Batch cost therefore does not grow with the stream's history, and no
matches are lost when a topic partition lags the others by days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import HOUR
from millrace.operators.joins import skew_aware_join
from millrace.sources.payloads import parse_energy, parse_valid_polls, filter_by_key
from millrace.sources.topics import Topic
from millrace.sources.versioned import (
    IdempotencyKey,
    VersionedTable,
    day_partition,
    hour_partition,
    collect_partition_names,
)
from millrace.sources.workspace import materialize
from millrace.streaming.lateness import arrived_within
from millrace.streaming.runtime import for_each_batch

_READINGS_SCHEMA = (
    "meter_key string, read_time int, usage_kwh float, meter_location string"
)
_POLLS_SCHEMA = "read_time int, temp_f float"


def start_live_join(
    spark: SparkSession,
    energy: Topic,
    weather: Topic,
    city_key: str,
    folder: str,
    progress: str,
    every: str | None = None,
    max_delay: int = HOUR,
) -> StreamingQuery:
    """Join readings and polls that reached the broker within ``max_delay`` and append the pairs."""
    readings = parse_energy(energy.subscribe(spark, progress), "msg_timestamp").drop(
        "user_id"
    )
    polls = parse_valid_polls(
        filter_by_key(weather.subscribe(spark, progress), city_key), "msg_timestamp"
    )
    events = readings.unionByName(
        polls.selectExpr("msg_timestamp", "localtime_epoch AS read_time", "temp_f"),
        True,
    )
    readings_table = VersionedTable(
        spark, f"{progress}/readings", _READINGS_SCHEMA, hour_partition("read_time")
    )
    polls_table = VersionedTable(
        spark, f"{progress}/polls", _POLLS_SCHEMA, day_partition("read_time")
    )
    pairs_table = _get_pairs_table(spark, folder)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        batch_df = materialize(batch_df)
        new_readings = batch_df.filter(F.isnull("temp_f")).to(readings_table.schema)
        new_polls = batch_df.filter(F.isnotnull("temp_f")).to(polls_table.schema)
        # Write the pairs first, before either state table contains this batch.
        all_polls = _read_matching_partitions(new_readings, polls_table).union(
            new_polls
        )
        new_reading_pairs = skew_aware_join(new_readings, all_polls, ["read_time"])
        stored_reading_pairs = skew_aware_join(
            _read_matching_partitions(new_polls, readings_table),
            new_polls,
            ["read_time"],
        )
        pairs_table.add(new_reading_pairs.union(stored_reading_pairs), idempotency_key)
        readings_table.add(new_readings, idempotency_key)
        polls_table.add(new_polls, idempotency_key)

    on_time_events = events.filter(arrived_within("read_time", max_delay)).drop(
        "msg_timestamp"
    )
    return for_each_batch(on_time_events, process_batch, progress, every)


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading-poll pairs joined so far."""
    return _get_pairs_table(spark, folder).read()


def _get_pairs_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, folder, f"{_READINGS_SCHEMA}, temp_f float", hour_partition("read_time")
    )


def _read_matching_partitions(df: DataFrame, table: VersionedTable) -> DataFrame:
    return table.read(collect_partition_names(df, table.partition))
