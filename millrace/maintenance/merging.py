"""Upsert meter messages into the readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join
from millrace.schemas import ENERGY_READINGS, TEXT
from millrace.sources.payloads import MESSAGE_ID_COLUMNS, parse_energy
from millrace.sources.versioned import (
    IdempotencyKey,
    VersionedTable,
    day_partition,
    collect_partition_names,
)
from millrace.sources.workspace import materialize, scratch_scope

_MERGE_KEYS = ["meter_key", "read_time"]
_SCHEMA = StructType([*ENERGY_READINGS, StructField("origin", TEXT)])


def get_readings_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the readings table, partitioned by day.

    Each row's ``origin`` is ``kept``, ``updated`` or ``inserted``.
    """
    return VersionedTable(spark, folder, _SCHEMA, day_partition("read_time"))


def load_readings(table: VersionedTable, readings: DataFrame) -> None:
    """Run the initial load of landed readings, skipping it if it has already been done."""
    table.add(
        readings.withColumn("origin", F.lit("kept")), IdempotencyKey("initial load")
    )


def merge_messages(table: VersionedTable, messages: DataFrame) -> None:
    """Upsert the latest complete message per meter and second, replacing all matching rows.

    Only the affected day partitions are rewritten, in a single atomic commit.
    """
    with scratch_scope():
        latest_readings = materialize(_get_latest_messages(messages))
        affected_partitions = collect_partition_names(latest_readings, table.partition)
        existing = table.read(affected_partitions)
        existing_keys = (
            existing.select(*_MERGE_KEYS)
            .distinct()
            .withColumn("origin", F.lit("updated"))
        )
        upserts = latest_readings.join(existing_keys, _MERGE_KEYS, "left").fillna(
            {"origin": "inserted"}
        )
        unchanged = skew_aware_join(
            existing, latest_readings.select(*_MERGE_KEYS), _MERGE_KEYS, "left_anti"
        )
        table.replace(unchanged.unionByName(upserts), affected_partitions)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    order_columns = ["msg_timestamp", *MESSAGE_ID_COLUMNS]
    values = F.struct("usage_kwh", "user_id", "meter_location")
    return (
        filter_not_null(
            parse_energy(messages, *order_columns), *_MERGE_KEYS, "usage_kwh"
        )
        .groupBy(*_MERGE_KEYS)
        .agg(F.max_by(values, F.struct(*order_columns)).alias("last"))
        .select(*_MERGE_KEYS, "last.*")
        .to(ENERGY_READINGS)
    )
