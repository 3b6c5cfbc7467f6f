"""Time series and summaries of the landed weather polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import DAY, HOUR, utc_day
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null
from millrace.operators.ordering import with_global_row_number
from millrace.sources.workspace import materialize


def filter_by_city(polls: DataFrame, city_key: str) -> DataFrame:
    """Return the polls whose key exactly matches ``city_key``."""
    return polls.filter(F.col("city_key") == city_key)


def build_city_series(polls: DataFrame, city_key: str) -> DataFrame:
    """Build one city's temperature and pressure series, with rows numbered in time order.

    ``polls`` must have a ``row_id`` column.
    """
    order_by = ["localtime_epoch", "temp_f", "pressure_in", "local_time", "row_id"]
    points = filter_not_null(filter_by_city(polls, city_key), "localtime_epoch").select(
        *order_by
    )
    return with_global_row_number(points, order_by, "point_no").select(
        "point_no", "localtime_epoch", "local_time", "temp_f", "pressure_in"
    )


def compute_daily_summary(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and summarize temperature, humidity, rain and wind per city and day."""
    stats_by_wind_dir = (
        filter_not_null(polls, "city_key", "localtime_epoch")
        .distinct()
        .groupBy(
            "city_key", utc_day("localtime_epoch").alias("weather_day"), "wind_dir"
        )
        .agg(
            F.count("*").alias("polls"),
            F.min("temp_f").alias("min_temp"),
            F.max("temp_f").alias("max_temp"),
            F.sum("temp_f").alias("temp_sum"),
            F.count("temp_f").alias("temp_count"),
            F.sum("humidity").alias("humidity_sum"),
            F.count("humidity").alias("humidity_count"),
            F.max("wind_kph").alias("max_wind"),
            F.count_if(F.col("precip_mm") > 0).alias("wet"),
        )
    )
    most_frequent_first = F.when(
        F.isnotnull("wind_dir"), F.struct(-F.col("polls"), "wind_dir")
    )
    return stats_by_wind_dir.groupBy("city_key", "weather_day").agg(
        F.sum("polls").alias("poll_count"),
        F.min("min_temp").alias("min_temp_f"),
        F.max("max_temp").alias("max_temp_f"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp_f"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "avg_humidity"
        ),
        F.max("max_wind").alias("max_wind_kph"),
        F.sum("wet").alias("wet_polls"),
        F.min(most_frequent_first)["wind_dir"].alias("main_wind_dir"),
    )


def forward_fill_hourly_temperature(polls: DataFrame) -> DataFrame:
    """Compute each city's hourly mean temperature, forward-filling missing hours."""
    hourly_temps = (
        filter_not_null(polls, "city_key", "localtime_epoch", "temp_f")
        .groupBy("city_key", floor_to("localtime_epoch", HOUR).alias("polled_hour"))
        .agg(F.count("*").alias("polls"), F.avg("temp_f").alias("temp_f"))
    )
    next_polled_hour = F.lead("polled_hour").over(
        Window.partitionBy("city_key").orderBy("polled_hour")
    )
    spans = hourly_temps.withColumn(
        "last_hour", F.coalesce(next_polled_hour - HOUR, "polled_hour")
    )
    hour_start = F.explode(F.sequence("polled_hour", "last_hour", F.lit(HOUR)))
    hours_stale = F.floor((F.col("hour_start") - F.col("polled_hour")) / HOUR)
    return spans.withColumn("hour_start", hour_start).select(
        "city_key",
        "hour_start",
        F.when(hours_stale == 0, F.col("polls")).otherwise(0).alias("poll_count"),
        "temp_f",
        hours_stale.alias("hours_stale"),
    )


def compute_poll_coverage(polls: DataFrame, interval: int = 300) -> DataFrame:
    """Compute the count and fraction of polling intervals with a temperature, per city and day.

    Each city gets a row for every day from its first poll to the table's last day, including days
    with no polls.
    """
    daily_counts = materialize(
        filter_not_null(polls, "city_key", "localtime_epoch")
        .groupBy("city_key", floor_to("localtime_epoch", interval).alias("slot"))
        .agg(F.count("*").alias("polls"), F.count("temp_f").alias("answers"))
        .groupBy("city_key", utc_day("slot").alias("weather_day"))
        .agg(
            F.sum("polls").alias("poll_count"),
            F.count_if(F.col("answers") > 0).alias("covered_intervals"),
        )
    )
    first_days = daily_counts.groupBy("city_key").agg(
        F.min("weather_day").alias("first_day")
    )
    date_range = F.sequence(
        "first_day", daily_counts.agg(F.max("weather_day")).scalar()
    )
    return (
        first_days.select("city_key", F.explode(date_range).alias("weather_day"))
        .join(daily_counts, ["city_key", "weather_day"], "left")
        .fillna(0)
        .withColumn("coverage", F.col("covered_intervals") * interval / DAY)
    )
