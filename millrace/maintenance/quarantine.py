"""Quarantine invalid weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.analytics.topic_health import (
    OK,
    count_verdicts,
    validate_weather_messages,
)
from millrace.schemas import MESSAGES, TEXT
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import materialize


def get_failed_polls_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of raw messages rejected by the latest validation, with ``verdict``."""
    return VersionedTable(
        spark, folder, StructType([*MESSAGES, StructField("verdict", TEXT)])
    )


def validate_polls(messages: DataFrame, quarantine: VersionedTable) -> DataFrame:
    """Overwrite the quarantine table with failed polls and count all polls per city and verdict."""
    is_invalid = F.col("verdict") != OK
    # Materialize so the expensive parsing runs once; valid responses are stored without a payload.
    validated = materialize(
        validate_weather_messages(messages).withColumn(
            "msg_value", F.when(is_invalid, F.col("msg_value"))
        )
    )
    quarantine.replace(validated.filter(is_invalid))
    return count_verdicts(validated)
