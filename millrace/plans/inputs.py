"""Shared helpers for the topics, tables and working directories that plans use."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import read_table, get_table_path
from millrace.sources.topics import FolderTopic
from millrace.sources.workspace import new_scratch_path

FEEDS = ("watch", "energy", "weather")


def get_stored_topic(data_dir: str, feed: str) -> FolderTopic:
    """Return a topic that replays a feed's stored messages from the beginning."""
    return FolderTopic(get_table_path(data_dir, f"{feed}_messages"))


def read_stored_messages(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, DataFrame]:
    """Read each feed's stored messages as a batch DataFrame."""
    return {feed: read_table(spark, data_dir, f"{feed}_messages") for feed in feeds}


def load_readings_and_polls(
    spark: SparkSession, data_dir: str, row_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the meter readings and weather polls from their landing tables."""
    return (
        read_table(spark, data_dir, "energy_readings", row_ids),
        read_table(spark, data_dir, "weather_readings", row_ids),
    )


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if set, otherwise a new scratch path in the shared directory."""
    return work_dir or new_scratch_path(spark, "run")


def get_output_and_checkpoint_dirs(
    spark: SparkSession, work_dir: str | None
) -> tuple[str, str]:
    """Return the output and checkpoint directories for a streaming job."""
    root = resolve_work_dir(spark, work_dir)
    return f"{root}/output", f"{root}/progress"
