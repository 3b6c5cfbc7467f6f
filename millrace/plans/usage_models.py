"""Models of energy usage as a function of weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.models import weather_response
from millrace.models.forecast import forecast_hourly_usage
from millrace.models.robust_line import fit_robust_line
from millrace.models.usage_line import Holdout
from millrace.plans.defaults import FIRST_TEST_DAY, USAGE_CITY
from millrace.plans.inputs import load_readings_and_polls


def usage_regression_job(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY, seed: int = 0
) -> DataFrame:
    """Fit and evaluate a linear model of usage on one city's temperature (70/30 train/test)."""
    return _create_holdout(spark, data_dir, city, seed).report()


def usage_regression_predictions(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY, seed: int = 0
) -> DataFrame:
    """Return actual and predicted usage for the linear model's training and test rows."""
    return _create_holdout(spark, data_dir, city, seed).predictions()


def robust_usage_regression(
    spark: SparkSession, data_dir: str, *, city: str = USAGE_CITY
) -> DataFrame:
    """Fit a linear model of usage on one city's temperature, robust to spikes and bad readings."""
    return fit_robust_line(*load_readings_and_polls(spark, data_dir), city)


def meter_temperature_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each meter's usage on local temperature to find weather-sensitive homes."""
    return weather_response.fit_lines_per_meter(
        *load_readings_and_polls(spark, data_dir)
    )


def usage_weather_regression(
    spark: SparkSession, data_dir: str, *, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Regress usage on cold, heat, humidity and wind across cities, and evaluate on later days."""
    return weather_response.fit_weather_regression(
        *load_readings_and_polls(spark, data_dir), test_from
    )


def usage_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on constant, linear and quadratic temperature models."""
    return weather_response.cross_validate_degrees(
        *load_readings_and_polls(spark, data_dir)
    )


def location_usage_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast each city's hourly usage from ``first_day`` using weather and earlier readings."""
    return forecast_hourly_usage(*load_readings_and_polls(spark, data_dir), first_day)


def _create_holdout(
    spark: SparkSession, data_dir: str, city: str, seed: int
) -> Holdout:
    return Holdout(
        *load_readings_and_polls(spark, data_dir, row_ids=True), city, seed=seed
    )
