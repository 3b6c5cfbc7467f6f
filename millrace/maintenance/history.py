"""Limit the size of the readings history by rolling up old readings into daily totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.clock import DAY
from millrace.functions.numbers import floor_to
from millrace.schemas import ENERGY_READINGS, LONG, TEXT, make_struct_type
from millrace.sources.versioned import IdempotencyKey, VersionedTable, day_partition

_SCHEMA = StructType(
    [
        *make_struct_type(tier=TEXT),
        *ENERGY_READINGS,
        *make_struct_type(reading_count=LONG),
    ]
)


def open_history_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the readings history table, partitioned by tier (``raw`` or ``daily``) and day."""
    return VersionedTable(
        spark, folder, _SCHEMA, F.concat_ws("-", "tier", day_partition("read_time"))
    )


def load_history(
    table: VersionedTable, readings: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    """Append raw readings unless a batch with this idempotency key has already been loaded."""
    table.add(
        readings.withColumns({"tier": F.lit("raw"), "reading_count": F.lit(1)}),
        idempotency_key,
    )


def expire_history(table: VersionedTable, cutoff_date: date) -> None:
    """Atomically replace raw readings before the cutoff with totals per meter, location and day.

    Only days that still have raw rows are read. Raw files loaded through this table instance are
    deleted immediately; files from earlier runs are then listed in its ``unused_folders``.
    """
    raw_partitions = [
        name for name in table.partitions() if "raw-" < name < f"raw-{cutoff_date}"
    ]
    if not raw_partitions:
        return
    affected_partitions = [
        *raw_partitions,
        *(name.replace("raw", "daily") for name in raw_partitions),
    ]
    day_start = floor_to("read_time", DAY).alias("read_time")
    daily_totals = (
        table.read(affected_partitions)
        .groupBy("meter_key", "user_id", "meter_location", day_start)
        .agg(
            F.sum("usage_kwh").alias("usage_kwh"),
            F.sum("reading_count").alias("reading_count"),
        )
    )
    table.replace(daily_totals.withColumn("tier", F.lit("daily")), affected_partitions)
    table.expire(grace=0)
