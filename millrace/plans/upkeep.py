"""Batch jobs that write to a table or topic. Each reads back and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.maintenance import history, hourly, merging, publishing
from millrace.plans.defaults import FIRST_RAW_DAY
from millrace.plans.inputs import load_readings_and_polls, resolve_work_dir
from millrace.sources.payloads import key_text, value_text
from millrace.sources.tables import read_table
from millrace.sources.topics import FolderTopic
from millrace.sources.versioned import IdempotencyKey


def hourly_energy_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the table of usage and weather per city and hour, or rebuild one day of it."""
    table = hourly.get_hourly_table(
        spark, f"{resolve_work_dir(spark, work_dir)}/hourly"
    )
    hourly.rebuild_hourly_table(table, *load_readings_and_polls(spark, data_dir), day)
    return table.read()


def energy_readings_merge(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert meter messages into a copy of the readings table, keeping the last sent per key."""
    table = merging.get_readings_table(
        spark, f"{resolve_work_dir(spark, work_dir)}/readings"
    )
    merging.load_readings(table, read_table(spark, data_dir, "energy_readings"))
    merging.merge_messages(table, read_table(spark, data_dir, "energy_messages"))
    return table.read()


def energy_history_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = FIRST_RAW_DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Store ingested readings and roll up those before ``cut_off`` into daily totals per meter."""
    table = history.open_history_table(
        spark, f"{resolve_work_dir(spark, work_dir)}/history"
    )
    history.load_history(
        table, read_table(spark, data_dir, "energy_readings"), IdempotencyKey("landed")
    )
    history.expire_history(table, cut_off)
    return table.read()


def watch_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the ingested watch events as comma-separated messages."""
    topic, rejects_dir = _create_topic(spark, "watch")
    publishing.publish_views(
        read_table(spark, data_dir, "watch_events"), topic, rejects_dir
    )
    return _decode_messages(topic.read(spark))


def energy_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the ingested meter readings as comma-separated messages."""
    topic, rejects_dir = _create_topic(spark, "energy")
    publishing.publish_readings(
        read_table(spark, data_dir, "energy_readings"), topic, rejects_dir
    )
    return _decode_messages(topic.read(spark))


def weather_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the ingested weather polls as nested JSON messages."""
    topic, _ = _create_topic(spark, "weather")
    publishing.publish_polls(read_table(spark, data_dir, "weather_readings"), topic)
    return _decode_messages(topic.read(spark))


def _create_topic(spark: SparkSession, feed: str) -> tuple[FolderTopic, str]:
    """Return an empty topic and a directory path for rows that cannot be published to it."""
    root = resolve_work_dir(spark, None)
    return FolderTopic(f"{root}/{feed}"), f"{root}/rejects"


def _decode_messages(messages: DataFrame) -> DataFrame:
    return messages.select(key_text().alias("msg_key"), value_text().alias("msg_value"))
