"""Build a training set for one meter from an archived landing folder."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics.archive import meter_of_record
from millrace.functions.clock import day_start_epoch
from millrace.operators.identity import uniform_draw, with_row_ids
from millrace.sources.json_folder import parse_records, read_lines, records_of_meter
from millrace.sources.workspace import materialize

logger = logging.getLogger(__name__)


def build_features(
    readings: DataFrame, run_date: date, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add the run date timestamp, ``features`` and a deterministic train/test split flag.

    ``features`` is the array [``stamp_time``, ``usage_kwh``]; convert it to a vector with
    ``pyspark.ml.functions.array_to_vector``.
    """
    readings_with_ids = with_row_ids(readings)
    run_timestamp = F.lit(day_start_epoch(run_date)).cast("long")
    features = F.array(run_timestamp.cast("double"), "usage_kwh")
    return readings_with_ids.withColumns(
        {
            "stamp_time": run_timestamp,
            "features": F.when(F.isnotnull("usage_kwh"), features),
            "is_train": uniform_draw(seed) < train_fraction,
        }
    ).drop("row_id")


def get_split_sizes(features: DataFrame) -> tuple[int, int]:
    """Return the training and test row counts."""
    return features.selectExpr("count_if(is_train)", "count_if(NOT is_train)").first()


def build_meter_features(
    spark: SparkSession, folder: str, run_date: date, meter_key: str | None = None
) -> DataFrame:
    """Run ``build_features`` for one meter and log the train/test split sizes.

    ``meter_key`` defaults to the meter in the folder's second record.
    """
    lines = read_lines(spark, folder)
    if meter_key is None:
        meter_key = meter_of_record(spark, folder, 2)
    if meter_key is None:
        readings = parse_records(lines.filter(F.lit(False)))
    else:
        readings = records_of_meter(lines, meter_key)
    features = materialize(
        build_features(readings.drop("user_id", "meter_location"), run_date)
    )
    logger.info(
        "meter %s has %d training rows and %d test rows",
        meter_key,
        *get_split_sizes(features)
    )
    return features
