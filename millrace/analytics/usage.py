"""Energy usage by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import hour_of_day, utc_day
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null, create_literal_df
from millrace.operators.ordering import top_n_per_group
from millrace.sources.workspace import materialize


def aggregate_usage_by_location(readings: DataFrame) -> DataFrame:
    """Compute each location's reading and meter counts, usage and share of total usage."""
    location_stats = materialize(
        filter_not_null(readings, "usage_kwh")
        .groupBy("meter_location")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("meter_key").alias("meter_count"),
            F.sum("usage_kwh").alias("total_usage"),
            F.avg("usage_kwh").alias("avg_usage"),
            F.max("usage_kwh").alias("max_usage"),
        )
    )
    grand_total = location_stats.agg(F.sum("total_usage")).scalar()
    return location_stats.withColumn(
        "usage_share", F.try_divide("total_usage", grand_total)
    )


def compute_usage_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate usage by location and day, by location, by day and overall, labeled by ``grain``."""
    # Pre-aggregate per meter and day, so the cube expands those rows instead of the raw readings.
    daily_meter_usage = readings.groupBy(
        "meter_location", utc_day("read_time").alias("usage_day"), "meter_key"
    ).agg(F.count("*").alias("readings"), F.sum("usage_kwh").alias("usage"))
    grains = F.lit(["location_day", "location", "day", "all"])
    cube = daily_meter_usage.cube("meter_location", "usage_day").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("readings").alias("reading_count"),
        F.count_distinct("meter_key").alias("meter_count"),
        F.sum("usage").alias("total_usage"),
    )
    # cube() returns no rows for empty input, but the grand total row is still required.
    zero_row = create_literal_df(
        readings.sparkSession, [(None, None, "all", 0, 0, None)], cube.schema
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("reading_count", "meter_count", "total_usage")
    ]
    return (
        cube.union(zero_row)
        .groupBy("grain", "meter_location", "usage_day")
        .agg(*totals)
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Find the peak hour and load factor per location and day. Ties go to the earliest hour."""
    hourly_usage = (
        filter_not_null(readings, "meter_location", "read_time", "usage_kwh")
        .groupBy(
            "meter_location",
            utc_day("read_time").alias("usage_day"),
            hour_of_day("read_time").alias("hour"),
        )
        .agg(F.sum("usage_kwh").alias("load"))
    )
    daily_peaks = hourly_usage.groupBy("meter_location", "usage_day").agg(
        F.max_by("hour", F.struct("load", -F.col("hour"))).alias("peak_hour"),
        F.max("load").alias("peak_usage"),
        F.sum("load").alias("total_usage"),
    )
    peak = F.col("peak_usage")
    return daily_peaks.withColumn(
        "load_factor", F.when(peak > 0, F.col("total_usage") / (24 * peak))
    )


def get_top_meters(readings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` meters by usage in each location, with their share of its total."""
    meter_totals = (
        filter_not_null(readings, "meter_key", "meter_location", "usage_kwh")
        .groupBy("meter_location", "meter_key")
        .agg(F.sum("usage_kwh").alias("total_usage"))
    )
    location_totals = meter_totals.groupBy("meter_location").agg(
        F.sum("total_usage").alias("location_usage")
    )
    order_by = [F.desc("total_usage"), "meter_key"]
    top_meters = top_n_per_group(
        meter_totals, ["meter_location"], order_by, n, "usage_rank"
    )
    return top_meters.join(location_totals, "meter_location").select(
        "meter_location",
        "usage_rank",
        "meter_key",
        "total_usage",
        F.try_divide("total_usage", "location_usage").alias("location_share"),
    )


def estimate_usage_quantiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 usage per location, with relative rank error at most 1/accuracy."""
    quantiles = (
        filter_not_null(readings, "usage_kwh")
        .groupBy("meter_location")
        .agg(
            F.count("*").alias("reading_count"),
            F.percentile_approx("usage_kwh", [0.5, 0.9, 0.99], accuracy).alias("found"),
        )
    )
    return quantiles.selectExpr(
        "meter_location",
        "reading_count",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )


def downsample(readings: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Return the first, last, min and max usage per location and time bucket, for line charts."""
    # Pre-aggregate per second: ordering by time and usage together would make Spark sort every row.
    per_second_stats = (
        filter_not_null(readings, "meter_location", "read_time", "usage_kwh")
        .groupBy("meter_location", "read_time")
        .agg(
            F.count("*").alias("readings"),
            F.min("usage_kwh").alias("least"),
            F.max("usage_kwh").alias("greatest"),
        )
    )
    bucket = floor_to("read_time", bucket_seconds).alias("bucket_start")
    return per_second_stats.groupBy("meter_location", bucket).agg(
        F.sum("readings").alias("reading_count"),
        F.min_by("least", "read_time").alias("first_usage"),
        F.max_by("greatest", "read_time").alias("last_usage"),
        F.min("least").alias("min_usage"),
        F.max("greatest").alias("max_usage"),
    )
