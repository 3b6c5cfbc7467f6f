"""Reports that depend only on meter readings."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import archive, meters, same_second, usage
from millrace.models.load_shapes import cluster_meters
from millrace.plans.defaults import CHART_METER
from millrace.sources.tables import read_table


def distinct_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reading timestamps across all meters."""
    return _readings(spark, data_dir).select("read_time").distinct()


def earliest_energy_readings(
    spark: SparkSession, data_dir: str, *, count: int = 500
) -> DataFrame:
    """Return the earliest ``count`` readings in the table, with row numbers."""
    return same_second.get_earliest_readings(_readings(spark, data_dir), count)


def usage_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading count, meter count, usage and share of total usage by location."""
    return usage.aggregate_usage_by_location(_readings(spark, data_dir))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by location and day, with subtotals for each and a grand total."""
    return usage.compute_usage_rollup(_readings(spark, data_dir))


def location_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour and load factor for each location and day."""
    return usage.find_peak_hours(_readings(spark, data_dir))


def top_meters_per_location(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` meters by usage in each location."""
    return usage.get_top_meters(_readings(spark, data_dir), count)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of usage for each location."""
    return usage.estimate_usage_quantiles(_readings(spark, data_dir))


def usage_series_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each location's usage series to four shape-preserving points per 15 minutes."""
    return usage.downsample(_readings(spark, data_dir))


def meter_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily usage alongside its previous-day and trailing-week usage."""
    return meters.compute_daily_usage(_readings(spark, data_dir))


def meter_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's month-to-date usage at each of its reading timestamps."""
    return meters.month_to_date(_readings(spark, data_dir))


def meter_stuck_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = 5
) -> DataFrame:
    """Find runs of consecutive readings in which a meter reported the same usage."""
    return meters.find_stuck_runs(_readings(spark, data_dir), min_length)


def meter_usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings above three times the meter's mean over the preceding 24 hours."""
    return meters.detect_spikes(_readings(spark, data_dir))


def meter_usage_limits(
    spark: SparkSession, data_dir: str, *, deviations: float = 4.0
) -> DataFrame:
    """Compute the per-meter usage threshold above which live readings trigger an alert."""
    return meters.compute_usage_thresholds(_readings(spark, data_dir), deviations)


def meter_usage_histogram(
    spark: SparkSession, data_dir: str, *, meter: str = CHART_METER
) -> DataFrame:
    """Compute a histogram of one meter's usage with 100 equal-width bins."""
    return meters.compute_usage_histogram(_readings(spark, data_dir), meter)


def meter_usage_cleanup(
    spark: SparkSession, data_dir: str, *, meter: str = CHART_METER
) -> DataFrame:
    """Return one meter's archived readings with numeric usage and placeholders removed."""
    return archive.cleaned_usage(read_table(spark, data_dir, "energy_lines"), meter)


def meter_load_clusters(
    spark: SparkSession, data_dir: str, *, kinds: int = 4
) -> DataFrame:
    """Cluster meters by daily load profile."""
    return cluster_meters(_readings(spark, data_dir), kinds)


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "energy_readings")
