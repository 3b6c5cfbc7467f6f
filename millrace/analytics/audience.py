"""Audience metrics: cohort retention, reach, heavy hitters and audience overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.analytics.views import has_category, is_like, select_views_with_valid_time
from millrace.functions.clock import utc_day
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join, lookup_join
from millrace.sources.payloads import key_text
from millrace.sources.workspace import materialize

# A sketch is exact up to 2^13 viewers and has a standard error of about 1.1% above that.
_SKETCH_LG_NOM_ENTRIES = 13


def compute_cohort_retention(views: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of viewers grouped by their first active day."""
    # The collected set is bounded by the number of calendar days, regardless of view count.
    active_days = (
        select_views_with_valid_time(filter_not_null(views, "user_key"), "user_key")
        .select("user_key", utc_day("view_time").alias("day"))
        .groupBy("user_key")
        .agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
        .select("cohort_day", F.explode("days").alias("day"))
    )
    return (
        active_days.groupBy(
            "cohort_day", F.datediff("day", "cohort_day").alias("days_since")
        )
        .agg(F.count("*").alias("active_viewers"))
        .withColumn(
            "cohort_size",
            F.max("active_viewers").over(Window.partitionBy("cohort_day")),
        )
        .withColumn("retention", F.col("active_viewers") / F.col("cohort_size"))
    )


def estimate_category_reach(views: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct viewers per category.

    Weekly estimates are unions of the daily sketches, so the views are scanned once. A theta sketch
    depends only on the set of viewers, not on row order or duplicates.
    """
    valid_views = select_views_with_valid_time(
        filter_not_null(views, "user_key").filter(has_category()),
        "category",
        "user_key",
    )
    # Hash the key first, because the sketch ignores empty keys.
    daily = valid_views.groupBy("category", utc_day("view_time").alias("view_day")).agg(
        F.count("*").alias("view_count"),
        F.theta_sketch_agg(F.xxhash64("user_key"), _SKETCH_LG_NOM_ENTRIES).alias(
            "viewers"
        ),
    )
    week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("view_day"))
        .rangeBetween(-6, 0)
    )
    weekly_sketch = F.theta_union_agg("viewers", _SKETCH_LG_NOM_ENTRIES).over(
        week_window
    )
    return daily.select(
        "category",
        "view_day",
        "view_count",
        F.theta_sketch_estimate("viewers").alias("daily_viewers"),
        F.theta_sketch_estimate(weekly_sketch).alias("weekly_viewers"),
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of messages with a non-null key.

    A frequent-items sketch yields a few hundred candidates, and a second pass counts only those.
    The other keys are never shuffled.
    """
    keys = filter_not_null(messages, "msg_key").select(key_text().alias("user_key"))
    candidates = keys.freqItems(["user_key"], min_share).first()[0]
    key = F.col("user_key")
    return (
        keys.groupBy(F.when(key.isin(candidates), key).alias("user_key"))
        .agg(F.count("*").alias("message_estimate"))
        .withColumn(
            "total_messages", F.sum("message_estimate").over(Window.partitionBy())
        )
        .filter(
            key.isNotNull()
            & (F.col("message_estimate") / F.col("total_messages") >= min_share)
        )
    )


def compute_audience_overlap(views: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of fan sets for each category pair with a fan in common."""
    category_sets = _get_liked_category_sets(views)
    fan_counts = materialize(
        category_sets.groupBy("category").agg(F.sum("fans").alias("fans"))
    )
    pairs = generate_category_pairs(category_sets).groupBy("category_a", "category_b")
    overlap = pairs.agg(F.sum("fans").alias("shared_fans"))
    for side in "ab":
        side_counts = fan_counts.toDF(f"category_{side}", f"fans_{side}")
        overlap = skew_aware_join(overlap, side_counts, [f"category_{side}"])
    jaccard = F.expr("shared_fans / (fans_a + fans_b - shared_fans)").alias("jaccard")
    return overlap.select(
        "category_a", "category_b", "fans_a", "fans_b", "shared_fans", jaccard
    )


def generate_category_pairs(category_sets: DataFrame) -> DataFrame:
    """Generate all category pairs within each ``taste``, spreading large sets across tasks."""
    left = category_sets.withColumnRenamed("category", "category_a")
    right = category_sets.selectExpr("taste", "category AS category_b")
    return skew_aware_join(
        left, right, ["taste"], condition=F.expr("category_a < category_b")
    )


def _get_liked_category_sets(views: DataFrame) -> DataFrame:
    """Return the distinct sets of liked categories, with one row per set and ``category``.

    ``fans`` is the number of viewers with that set, which lets pairs be generated once per set
    rather than per viewer. ``taste`` is a 128-bit fingerprint of the set, so no set is collected.
    """
    liked_views = filter_not_null(views, "user_key").filter(has_category() & is_like())
    user_categories = materialize(liked_views.select("user_key", "category").distinct())
    fingerprint_parts = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "category"))) for seed in (1, 2)
    ]
    representative_users = (
        user_categories.groupBy("user_key")
        .agg(F.concat_ws("-", *fingerprint_parts).alias("taste"))
        .groupBy("taste")
        .agg(F.min("user_key").alias("user_key"), F.count("*").alias("fans"))
    )
    return materialize(
        lookup_join(user_categories, representative_users, ["user_key"]).drop(
            "user_key"
        )
    )
