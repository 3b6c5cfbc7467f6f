"""Serialize and publish rows as messages to replay or backfill a topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.schemas import (
    ENERGY_PAYLOAD,
    TEXT,
    WATCH_PAYLOAD,
    WEATHER_PAYLOAD,
    get_weather_column_name,
)
from millrace.sources.topics import Topic


def publish_views(views: DataFrame, topic: Topic, rejects: str) -> None:
    """Publish views keyed by viewer. Append rows with a comma in a field to ``rejects``."""
    _publish_as_csv(views, "user_key", WATCH_PAYLOAD, topic, rejects)


def publish_readings(readings: DataFrame, topic: Topic, rejects: str) -> None:
    """Publish readings keyed by meter id. Append rows with a comma in a field to ``rejects``."""
    _publish_as_csv(readings, "user_id", ENERGY_PAYLOAD, topic, rejects)


def publish_polls(polls: DataFrame, topic: Topic) -> None:
    """Publish flat weather rows as strict, nested JSON keyed by city, omitting null fields."""
    sections = [
        F.struct(
            *(
                F.expr(f"`{get_weather_column_name(name)}` AS `{name}`")
                for name in section.dataType.names
            )
        ).alias(section.name)
        for section in WEATHER_PAYLOAD
    ]
    topic.publish(_to_messages(polls, "city_key", F.to_json(F.struct(*sections))))


def _publish_as_csv(
    df: DataFrame, key_column: str, fields: Sequence[str], topic: Topic, rejects: str
) -> None:
    """Publish rows as CSV, with nulls as empty fields.

    The format cannot escape commas, so rows containing one are written to ``rejects`` instead.
    """
    string_columns = [name for name in fields if df.schema[name].dataType == TEXT]
    has_comma = F.concat_ws("", *string_columns).contains(",")
    df.filter(has_comma).write.mode("append").parquet(rejects)
    csv_fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    topic.publish(
        _to_messages(df.filter(~has_comma), key_column, F.concat_ws(",", *csv_fields))
    )


def _to_messages(df: DataFrame, key_column: str, value: Column) -> DataFrame:
    return df.select(
        F.col(key_column).cast("string").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )
