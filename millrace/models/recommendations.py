"""Recommend categories based on viewers with the same favourite category.

Viewers are grouped by their most-liked category. A category's score is the fraction of the group
that likes it, smoothed towards the global fraction for small groups. No category pairs are
generated, so the cost is linear in the number of likes, even with bot traffic.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.analytics.views import has_category, is_like, select_views_with_valid_time
from millrace.functions.clock import day_start_epoch
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join, lookup_join
from millrace.operators.ordering import with_global_row_number, top_n_per_group
from millrace.sources.workspace import materialize


def recommend_categories(
    views: DataFrame, cutoff_date: date, top_n: int = 3, prior_viewers: int = 10
) -> DataFrame:
    """Recommend the ``top_n`` categories that each viewer had not liked before ``cutoff_date``.

    Only viewers with a like before the cutoff are included. Group scores are smoothed with
    ``prior_viewers`` pseudo-observations at the global average.
    """
    liked_views = filter_not_null(views, "user_key").filter(has_category() & is_like())
    likes = select_views_with_valid_time(liked_views, "user_key", "category").filter(
        F.col("view_time") < day_start_epoch(cutoff_date)
    )
    like_counts = materialize(
        likes.groupBy("user_key", "category").agg(F.count("*").alias("likes"))
    )
    viewer_count = like_counts.select("user_key").distinct().count()
    category_shares = like_counts.groupBy("category").agg(
        (F.count("*") / viewer_count).alias("share")
    )
    like_counts = materialize(lookup_join(like_counts, category_shares, ["category"]))
    # Break ties in favour of the rarer category, which is more informative about the viewer.
    favourite = F.min_by("category", F.struct(-F.col("likes"), "share", "category"))
    viewers = materialize(
        like_counts.groupBy("user_key").agg(
            favourite.alias("favourite"), (F.count("*") + top_n).alias("depth")
        )
    )
    group_sizes = materialize(
        viewers.groupBy("favourite").agg(
            (F.count("*") + prior_viewers).alias("members")
        )
    )
    prior_votes = prior_viewers * F.col("share")
    group_rankings = (
        skew_aware_join(like_counts, viewers.drop("depth"), ["user_key"])
        .groupBy("favourite", "category", "share")
        .agg((F.count("*") + prior_votes).alias("votes"))
    )
    global_group_key = F.lit("").alias("favourite")
    global_ranking = category_shares.select(
        global_group_key, "category", "share", prior_votes.alias("votes")
    )
    viewer_groups = viewers.union(viewers.withColumn("favourite", global_group_key))
    candidates = (
        _get_top_candidates(
            viewer_groups, group_rankings.union(global_ranking).drop("share")
        )
        .groupBy("user_key", "category")
        .agg(F.max("votes").alias("votes"))
        .join(like_counts, ["user_key", "category"], "left_anti")
    )
    sort_order = [F.desc("votes"), "category"]
    recommendations = top_n_per_group(
        candidates, ["user_key"], sort_order, top_n, "recommendation_rank"
    )
    return skew_aware_join(
        recommendations.join(viewers, "user_key"), group_sizes, ["favourite"]
    ).selectExpr(
        "user_key", "recommendation_rank", "category", "votes / members AS score"
    )


def _get_top_candidates(viewer_groups: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ``depth`` categories in the ranking for each viewer's ``favourite`` group.

    ``depth`` is the number of categories already liked plus the number of recommendations
    requested, so lower-ranked categories cannot appear in the result.
    """
    rankings = with_global_row_number(
        rankings, ["favourite", F.desc("votes"), "category"], "place"
    )
    bounds = rankings.groupBy("favourite").agg(
        F.min("place").alias("top"), F.max("place").alias("bottom")
    )
    positions = F.sequence("top", F.least("bottom", F.col("top") + F.col("depth") - 1))
    candidate_positions = lookup_join(viewer_groups, bounds, ["favourite"]).withColumn(
        "place", F.explode(positions)
    )
    return skew_aware_join(
        candidate_positions.select("user_key", "place"), rankings, ["place"]
    )
