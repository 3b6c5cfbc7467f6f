"""Reports that use only the weather polls."""

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import weather
from millrace.plans.defaults import CHART_CITY
from millrace.sources.tables import read_table


def weather_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return up to ``count`` rows of the weather table to preview the ingested data."""
    return _read_polls(spark, data_dir).limit(count)


def weather_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch timestamp of each ingested poll."""
    return _read_polls(spark, data_dir).select("localtime_epoch")


def city_weather_series(
    spark: SparkSession, data_dir: str, *, city: str = CHART_CITY
) -> DataFrame:
    """Return one city's temperature and pressure, numbered in time order for line charts."""
    return weather.build_city_series(_read_polls(spark, data_dir, row_ids=True), city)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature range, humidity, precipitation and wind per city and day."""
    return weather.compute_daily_summary(_read_polls(spark, data_dir))


def weather_hourly_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's hourly temperature, forward-filled across outages."""
    return weather.forward_fill_hourly_temperature(_read_polls(spark, data_dir))


def weather_poll_coverage(
    spark: SparkSession, data_dir: str, *, interval: int = 300
) -> DataFrame:
    """Compute the fraction of polling intervals with a temperature per city and day."""
    return weather.compute_poll_coverage(_read_polls(spark, data_dir), interval)


def _read_polls(spark: SparkSession, data_dir: str, row_ids: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings", row_ids)
