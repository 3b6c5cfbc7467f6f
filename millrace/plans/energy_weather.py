"""Reports that join meter readings with weather data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import own_city, same_second
from millrace.analytics.scatter import sample_scatter_points
from millrace.plans.defaults import CHART_DAY, USAGE_CITY
from millrace.plans.inputs import load_readings_and_polls


def energy_weather_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to weather polls on epoch second, regardless of city."""
    return same_second.join_all_columns(*load_readings_and_polls(spark, data_dir))


def locations_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations whose readings match a weather poll on epoch second."""
    return same_second.count_matched_readings_by_location(
        *load_readings_and_polls(spark, data_dir)
    )


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched readings and output rows of the epoch-second join per location."""
    return same_second.compute_join_coverage(*load_readings_and_polls(spark, data_dir))


def city_usage_analysis(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY
) -> DataFrame:
    """Join readings to one city's polls on epoch second, deduplicate and add chart labels."""
    return same_second.build_labelled_pairs(
        *load_readings_and_polls(spark, data_dir), city
    )


def city_usage_day_series(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY, day: date = CHART_DAY
) -> DataFrame:
    """Return one day of a city's deduplicated epoch-second join, numbered in time order."""
    return same_second.build_day_series(
        *load_readings_and_polls(spark, data_dir), city, day
    )


def earliest_rows_city_join(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY, count: int = 500
) -> DataFrame:
    """Preview one city's epoch-second join using the earliest rows of both tables."""
    return same_second.preview_join(
        *load_readings_and_polls(spark, data_dir), city, count
    )


def usage_scatter_sample(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY, per_band: int = 200
) -> DataFrame:
    """Sample usage-temperature points equally from each five-degree band for a scatter plot."""
    readings, polls = load_readings_and_polls(spark, data_dir, row_ids=True)
    return sample_scatter_points(readings, polls, city, per_band)


def reading_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its city's latest temperature within the preceding hour."""
    return own_city.with_latest_weather(*load_readings_and_polls(spark, data_dir))


def reading_interpolated_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with a temperature interpolated between its city's polls."""
    return own_city.interpolate_temperature(*load_readings_and_polls(spark, data_dir))


def usage_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and maximum usage per city and five-degree temperature band."""
    return own_city.aggregate_usage_by_temperature_band(
        *load_readings_and_polls(spark, data_dir)
    )


def weather_usage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each city's hourly usage with each of six weather measures."""
    return own_city.compute_usage_correlations(
        *load_readings_and_polls(spark, data_dir)
    )


def degree_day_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage per city, with heating and cooling degree days."""
    return own_city.compute_degree_days(*load_readings_and_polls(spark, data_dir))


def local_hour_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean usage per city and local hour, separately for weekdays and weekends."""
    return own_city.compute_local_load_profile(
        *load_readings_and_polls(spark, data_dir)
    )
