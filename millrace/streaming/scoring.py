"""Score streaming messages with usage limits and a regression model fitted on the landed tables.

The limits and the model are pinned on the first start and reused on every restart, so a retried
batch produces the same results.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.models.usage_line import UsageLine
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import Lookup
from millrace.sources import files
from millrace.sources.payloads import (
    MESSAGE_ID_COLUMNS,
    parse_energy,
    parse_valid_polls,
    filter_by_key,
)
from millrace.sources.topics import Topic
from millrace.sources.versioned import IdempotencyKey, VersionedTable, day_partition
from millrace.streaming.runtime import append_to_folder, for_each_batch

_ALERTS_SCHEMA = """
    msg_partition long, msg_offset long, meter_key string, read_time int,
    usage_kwh float, usage_limit double
"""
_PREDICTIONS_SCHEMA = """
    msg_partition long, msg_offset long, localtime_epoch int, temp_f float, predicted_usage double
"""


def start_alerts(
    spark: SparkSession,
    topic: Topic,
    limits: DataFrame,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for every message whose usage is above its meter's ``usage_limit``."""
    limits_table = VersionedTable(
        spark, f"{progress}/limits", "meter_key string, usage_limit double"
    )
    limits_table.add(limits, IdempotencyKey("first start"))
    alerts = alerts_table(spark, folder)
    limits_lookup = Lookup.measure(limits_table.read(), ["meter_key"])

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        exceeds_limit = F.col("usage_kwh") > F.col("usage_limit")
        alerts.add(
            limits_lookup.join(batch_df, condition=exceeds_limit), idempotency_key
        )

    readings = parse_energy(topic.subscribe(spark, progress), *MESSAGE_ID_COLUMNS)
    valid_readings = filter_not_null(readings, "meter_key", "usage_kwh").drop(
        "user_id", "meter_location"
    )
    return for_each_batch(valid_readings, process_batch, progress, every)


def alerts_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the alerts table, partitioned by reading date."""
    return VersionedTable(spark, folder, _ALERTS_SCHEMA, day_partition("read_time"))


def train_usage_line(
    readings: DataFrame, polls: DataFrame, city_key: str, model_folder: str
) -> UsageLine:
    """Fit a linear regression of usage on the city's temperature and save it for scoring."""
    model = UsageLine.fit(readings, polls, city_key)
    model.save(readings.sparkSession, model_folder)
    return model


def load_pinned_model(
    spark: SparkSession, model_folder: str, progress: str
) -> UsageLine:
    """Return the model that was current in ``model_folder`` when the stream first started."""

    def load_current_params() -> tuple:
        model = UsageLine.load(spark, model_folder)
        if model is None:
            raise FileNotFoundError(f"no usage line has been saved in {model_folder}")
        return astuple(model)

    return UsageLine(
        *files.load_or_create_json(spark, f"{progress}/line.json", load_current_params)
    )


def start_usage_scoring(
    spark: SparkSession,
    topic: Topic,
    city_key: str,
    model_folder: str,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the saved model's usage prediction for each of the city's valid weather polls."""
    model = load_pinned_model(spark, model_folder, progress)
    polls = parse_valid_polls(
        filter_by_key(topic.subscribe(spark, progress), city_key), *MESSAGE_ID_COLUMNS
    )
    predictions = polls.select(
        *MESSAGE_ID_COLUMNS,
        "localtime_epoch",
        "temp_f",
        model.predict().alias("predicted_usage"),
    )
    return append_to_folder(predictions, folder, progress, every)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictions written so far."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(folder)
