"""Data quality checks on landed tables: row counts, field types, invalid values, unknown meters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import member_kinds, shape
from millrace.operators.frames import filter_not_null, union_all

KPH_PER_MPH = 1.609344
MILLIBAR_PER_INCH = 33.8639


def count_table_rows(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count each table's total rows, rows with a non-null key, and distinct rows.

    ``tables`` maps each table name to its DataFrame and key column.
    """

    def count_rows(name: str, df: DataFrame, key: str) -> DataFrame:
        distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        keyed_copies = F.when(F.isnotnull(key), F.col("copies"))
        return distinct_df.agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.zeroifnull(F.sum(keyed_copies)).alias("keyed_rows"),
            F.count("*").alias("distinct_rows"),
        )

    return union_all(count_rows(name, df, key) for name, (df, key) in tables.items())


def profile_json_schema(lines: DataFrame) -> DataFrame:
    """Return the line count and first file for each top-level JSON field and value type.

    Most lines differ only in their values, so each ``shape`` is counted and parsed once.
    """

    def aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_file").alias("first_file"),
        )

    # Pre-aggregate per file: min() on a string column would make Spark sort every line.
    file_counts = lines.groupBy(
        shape(F.col("line_text")).alias("shape"), F.col("file_name").alias("first_file")
    ).agg(F.count("*").alias("line_count"))
    fields = aggregate_counts(file_counts, "shape").select(
        "*", F.inline(member_kinds(F.col("shape")))
    )
    return aggregate_counts(fields, "field_name", "value_kind")


def audit_weather(polls: DataFrame) -> DataFrame:
    """Count polls per city with a missing temperature, unit mismatches or out-of-range values."""

    def count_mismatches(column: str, expected: Column, tolerance: float) -> Column:
        return F.count_if(F.abs(F.col(column) - expected) > tolerance)

    in_range = (
        F.col("humidity").between(0, 100)
        & F.col("cloud").between(0, 100)
        & F.col("wind_degree").between(0, 360)
    )
    expected_pressure_mb = MILLIBAR_PER_INCH * F.col("pressure_in")
    return polls.groupBy("city_key").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("temp_f")).alias("missing_temp"),
        count_mismatches("temp_f", 1.8 * F.col("temp_c") + 32, 0.5).alias(
            "temp_mismatch"
        ),
        count_mismatches("wind_kph", KPH_PER_MPH * F.col("wind_mph"), 0.5).alias(
            "wind_mismatch"
        ),
        count_mismatches("pressure_mb", expected_pressure_mb, 1.0).alias(
            "pressure_mismatch"
        ),
        F.count_if(~in_range).alias("out_of_range"),
    )


def audit_meter_registry(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile the meter registry with the readings.

    Each meter in either input is classified as ``unlisted``, ``silent``, ``moved`` or ``ok``.
    """
    location_stats = (
        filter_not_null(readings, "user_id")
        .groupBy("user_id", "meter_location")
        .agg(F.count("*").alias("readings"), F.max("read_time").alias("last_time"))
    )
    latest_first = F.when(
        F.isnotnull("last_time") & F.isnotnull("meter_location"),
        F.struct(-F.col("last_time"), "meter_location"),
    )
    reported = location_stats.groupBy("user_id").agg(
        F.min(latest_first)["meter_location"].alias("last_location"),
        F.sum("readings").alias("readings"),
    )
    registry = meters.selectExpr(
        "user_id", "meter_location AS listed_location", "true AS listed"
    )
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("readings"), "silent")
        .when(F.col("listed_location") != F.col("last_location"), "moved")
        .otherwise("ok")
    )
    return registry.join(reported, "user_id", "full").select(
        "user_id",
        "listed_location",
        "last_location",
        F.zeroifnull("readings").alias("reading_count"),
        status.alias("status"),
    )
