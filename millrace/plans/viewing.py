"""Reports and models of viewer behaviour and engagement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import audience, engagement, journeys
from millrace.models.likes import score_later_views
from millrace.models.recommendations import recommend_categories
from millrace.plans.defaults import FIRST_TEST_DAY
from millrace.sources.tables import read_table


def landed_viewer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean watch time, views and likes per viewer and category from the landing table."""
    return engagement.compute_viewer_metrics(_read_views(spark, data_dir))


def liked_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by like count, with the mean watch time of their liked views."""
    return engagement.rank_categories_by_likes(_read_views(spark, data_dir))


def viewer_top_categories(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return each viewer's top categories, ranked by likes and then by views."""
    return engagement.get_top_categories_per_viewer(_read_views(spark, data_dir), count)


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, viewers, likes, watch time and the change in views per category and day."""
    return engagement.compute_daily_trend(_read_views(spark, data_dir))


def like_rate_by_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like rate per category and five-second watch time band."""
    return engagement.compute_like_rate_by_band(_read_views(spark, data_dir))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new viewers."""
    return audience.compute_cohort_retention(_read_views(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct viewers per day and per trailing week."""
    return audience.estimate_category_reach(_read_views(spark, data_dir))


def approx_heavy_viewers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter keys in the watch topic, which suggest bots or shared accounts."""
    return audience.find_heavy_hitters(
        read_table(spark, data_dir, "watch_messages"), min_share
    )


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared fan count and Jaccard similarity for pairs of categories."""
    return audience.compute_audience_overlap(_read_views(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition frequencies between viewers' consecutive views."""
    return journeys.compute_transitions(_read_views(spark, data_dir))


def category_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution (long-run view share) of the category transitions."""
    return journeys.compute_stationary_distribution(_read_views(spark, data_dir))


def like_prediction(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict each view's like probability from ``first_day`` on, training on earlier views."""
    return score_later_views(_read_views(spark, data_dir), first_day)


def category_recommendations(
    spark: SparkSession, data_dir: str, *, before: date = FIRST_TEST_DAY
) -> DataFrame:
    """Recommend three categories that each viewer has not yet liked but similar viewers have."""
    return recommend_categories(_read_views(spark, data_dir), before)


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_events")
