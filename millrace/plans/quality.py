"""Data quality checks for the topics and landing tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import table_health, topic_health
from millrace.maintenance.quarantine import get_failed_polls_table, validate_polls
from millrace.plans.inputs import FEEDS, read_stored_messages, resolve_work_dir
from millrace.sources.tables import read_table

_KEY_COLUMNS = {
    "watch_events": "user_key",
    "energy_readings": "meter_key",
    "weather_readings": "city_key",
}


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return topic_health.find_offset_gaps(read_stored_messages(spark, data_dir, *FEEDS))


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-broker latency for watch events and meter readings by arrival date."""
    return topic_health.build_delay_report(
        read_stored_messages(spark, data_dir, "watch", "energy")
    )


def weather_poll_validation(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid weather responses and count all responses by city and outcome."""
    quarantine_table = get_failed_polls_table(
        spark, f"{resolve_work_dir(spark, work_dir)}/quarantine"
    )
    return validate_polls(
        read_table(spark, data_dir, "weather_messages"), quarantine_table
    )


def landed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a key and distinct rows in each landing table."""
    return table_health.count_table_rows(
        {
            name: (read_table(spark, data_dir, name), key_column)
            for name, key_column in _KEY_COLUMNS.items()
        }
    )


def energy_json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in the archived JSON lines."""
    lines = read_table(spark, data_dir, "energy_lines")
    return table_health.profile_json_schema(lines)


def weather_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each city's ingested polls for inconsistent units and out-of-range values."""
    return table_health.audit_weather(read_table(spark, data_dir, "weather_readings"))


def meter_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that are unregistered, have no readings or report a mismatched location."""
    meters = read_table(spark, data_dir, "meters")
    return table_health.audit_meter_registry(
        meters, read_table(spark, data_dir, "energy_readings")
    )
