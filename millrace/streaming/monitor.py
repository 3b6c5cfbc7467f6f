"""Daily error metrics for the saved usage regression model against actual meter readings.

The pairs for each second are the cross product of its readings and polls, so the metrics can be
derived from per-second sums for each side. Only those sums are stored: late messages are always
included and the pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.clock import utc_day
from millrace.models.usage_line import UsageLine
from millrace.operators.frames import filter_not_null
from millrace.sources.payloads import parse_energy, parse_valid_polls, filter_by_key
from millrace.sources.topics import Topic
from millrace.sources.versioned import (
    IdempotencyKey,
    KeyedTable,
    VersionedTable,
    day_partition,
    collect_partition_names,
)
from millrace.sources.workspace import materialize
from millrace.streaming.runtime import for_each_batch
from millrace.streaming.scoring import load_pinned_model

_PER_SECOND_SCHEMA = """
    read_time int, usage_count long, usage_sum double, usage_squares double,
    prediction_count long, prediction_sum double, prediction_squares double
"""
_DAILY_SCHEMA = """
    usage_day date, pair_count long, mean_usage double, mean_prediction double,
    mse double, train_mse double
"""


def start_model_monitor(
    spark: SparkSession,
    energy: Topic,
    weather: Topic,
    city_key: str,
    model_folder: str,
    folder: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the saved model's daily error metrics, recomputing only each batch's affected days."""
    model = load_pinned_model(spark, model_folder, progress)
    required_columns = ("read_time", "usage_kwh")
    readings = filter_not_null(
        parse_energy(energy.subscribe(spark, progress), only=required_columns),
        *required_columns,
    )
    polls = parse_valid_polls(
        filter_by_key(weather.subscribe(spark, progress), city_key)
    )
    usage_sums = _to_partial_sums(
        readings, "read_time", "usage", F.col("usage_kwh").cast("double")
    )
    prediction_sums = _to_partial_sums(
        polls, "localtime_epoch", "prediction", model.predict()
    )
    per_second_table = KeyedTable(
        spark,
        f"{progress}/seconds",
        _PER_SECOND_SCHEMA,
        _merge_partial_sums,
        day_partition("read_time"),
    )
    daily_table = monitor_table(spark, folder)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        sums = materialize(_merge_partial_sums(batch_df))
        per_second_table.add(sums, idempotency_key)
        affected_partitions = collect_partition_names(sums, per_second_table.partition)
        daily_table.replace(
            _compute_daily_metrics(per_second_table.read(affected_partitions), model),
            affected_partitions,
        )

    return for_each_batch(
        usage_sums.unionByName(prediction_sums, True), process_batch, progress, every
    )


def monitor_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the daily table of pair count, mean usage, mean prediction, MSE and training MSE."""
    return VersionedTable(
        spark, folder, _DAILY_SCHEMA, F.col("usage_day").cast("string")
    )


def _to_partial_sums(
    df: DataFrame, time_column: str, prefix: str, value: Column
) -> DataFrame:
    return df.select(
        F.col(time_column).alias("read_time"),
        F.lit(1).alias(f"{prefix}_count"),
        value.alias(f"{prefix}_sum"),
        (value * value).alias(f"{prefix}_squares"),
    )


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    sum_columns = sums.drop("read_time").columns
    return sums.groupBy("read_time").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def _compute_daily_metrics(per_second_sums: DataFrame, model: UsageLine) -> DataFrame:
    def sum_over_pairs(usage_stat: str, prediction_stat: str) -> Column:
        return F.sum(
            F.col(f"usage_{usage_stat}") * F.col(f"prediction_{prediction_stat}")
        )

    pair_count = sum_over_pairs("count", "count")
    sum_of_squares = sum_over_pairs("squares", "count") + sum_over_pairs(
        "count", "squares"
    )
    return (
        filter_not_null(per_second_sums, "usage_count", "prediction_count")
        .groupBy(utc_day("read_time").alias("usage_day"))
        .agg(
            pair_count.alias("pair_count"),
            (sum_over_pairs("sum", "count") / pair_count).alias("mean_usage"),
            (sum_over_pairs("count", "sum") / pair_count).alias("mean_prediction"),
            (
                F.abs(sum_of_squares - 2 * sum_over_pairs("sum", "sum")) / pair_count
            ).alias("mse"),
            F.lit(model.mse).cast("double").alias("train_mse"),
        )
    )
