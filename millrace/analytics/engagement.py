"""Engagement metrics: views, likes and watch time per viewer and per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.analytics.views import (
    has_category,
    is_like,
    select_views_with_valid_time,
    parse_watch_seconds,
)
from millrace.functions.clock import utc_day
from millrace.functions.numbers import floor_to, to_integer
from millrace.operators.frames import prevent_filter_pushdown, filter_not_null
from millrace.operators.ordering import with_global_row_number, top_n_per_group
from millrace.sources.workspace import materialize


def compute_viewer_metrics(views: DataFrame) -> DataFrame:
    """Compute mean watch time, views and likes per viewer and category (batch or streaming)."""
    return views.groupBy("user_key", "category").agg(
        F.avg(parse_watch_seconds()).alias("avg_watch_time"),
        F.count("*").alias("total_viewed"),
        F.count_if(is_like()).alias("likes"),
    )


def rank_categories_by_likes(views: DataFrame) -> DataFrame:
    """Rank categories by likes. Each ``liked`` value parsing to 1, e.g. ``01``, has its own row."""
    like_stats = (
        views.filter(to_integer("liked") == 1)
        .groupBy("category", "liked")
        .agg(
            F.count("*").alias("like_count"),
            F.avg(parse_watch_seconds()).alias("avg_watch_time"),
        )
    )
    return with_global_row_number(
        like_stats, [F.desc("like_count"), "category", "liked"], "like_rank"
    )


def get_top_categories_per_viewer(views: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each viewer's top categories by likes, then views, with the viewer's view share."""
    valid_views = filter_not_null(views, "user_key").filter(has_category())
    metrics = materialize(compute_viewer_metrics(valid_views).drop("avg_watch_time"))
    totals = metrics.groupBy("user_key").agg(F.sum("total_viewed").alias("all_viewed"))
    sort_cols = [F.desc("likes"), F.desc("total_viewed"), "category"]
    top_categories = top_n_per_group(
        metrics, ["user_key"], sort_cols, top_n, "category_rank"
    )
    return top_categories.join(totals, "user_key").select(
        "user_key",
        "category_rank",
        "category",
        "total_viewed",
        "likes",
        (F.col("total_viewed") / F.col("all_viewed")).alias("view_share"),
    )


def compute_daily_trend(views: DataFrame) -> DataFrame:
    """Compute daily engagement per category, with its view share and day-over-day view change."""
    valid_views = select_views_with_valid_time(
        views.filter(has_category()), "category", "user_key", "liked", "watch_time"
    )
    daily = materialize(
        valid_views.groupBy("category", utc_day("view_time").alias("view_day")).agg(
            F.count("*").alias("view_count"),
            F.count_distinct("user_key").alias("viewer_count"),
            F.count_if(is_like()).alias("likes"),
            F.avg(parse_watch_seconds()).alias("avg_watch_time"),
        )
    )
    # Safe to broadcast: at most one row per day of the 31-bit epoch, which is under 25,000 rows.
    daily_totals = F.broadcast(
        daily.groupBy("view_day").agg(F.sum("view_count").alias("day_views"))
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("view_day"))
    previous_day_views = F.coalesce(
        F.sum("view_count").over(category_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return daily.join(daily_totals, "view_day").select(
        *daily.columns,
        (F.col("view_count") / F.col("day_views")).alias("day_share"),
        (F.col("view_count") - previous_day_views).alias("view_change"),
    )


def compute_like_rate_by_band(
    views: DataFrame, band_seconds: int = 5, last_band: int = 30
) -> DataFrame:
    """Compute the like rate per category and watch-time band. The last band is open-ended."""
    watch_seconds = parse_watch_seconds().alias("spent")
    parsed_views = views.filter(has_category()).select(
        "category", "liked", watch_seconds
    )
    band = floor_to(F.least("spent", F.lit(last_band)), band_seconds).cast("int")
    return (
        prevent_filter_pushdown(parsed_views)
        .filter(F.col("spent") >= 0)
        .groupBy("category", band.alias("band_low"))
        .agg(F.count("*").alias("view_count"), F.count_if(is_like()).alias("likes"))
        .withColumn("like_rate", F.col("likes") / F.col("view_count"))
    )
