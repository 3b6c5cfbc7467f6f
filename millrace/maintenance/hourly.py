"""Maintain the summary table of usage and weather per city and hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics.own_city import compute_hourly_summary
from millrace.functions.clock import is_on_day
from millrace.sources.versioned import VersionedTable, day_partition

_SCHEMA = """
    city_name string, hour_start bigint, reading_count bigint, meter_count bigint,
    total_usage double, poll_count bigint, avg_temp_f double, avg_humidity double
"""


def get_hourly_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the hourly city summary table, partitioned by day."""
    return VersionedTable(spark, folder, _SCHEMA, day_partition("hour_start"))


def rebuild_hourly_table(
    table: VersionedTable,
    readings: DataFrame,
    polls: DataFrame,
    day: date | None = None,
) -> None:
    """Recompute and overwrite one day's partition, or the whole table if ``day`` is None."""
    if day is not None:
        readings = readings.filter(is_on_day("read_time", day))
        polls = polls.filter(is_on_day("localtime_epoch", day))
    table.replace(
        compute_hourly_summary(readings, polls), None if day is None else [day]
    )
