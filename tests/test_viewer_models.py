"""Test the viewer models on held-out days and against brute-force reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millrace.functions.clock import day_start_epoch
from millrace.models.likes import score_later_views
from millrace.models.recommendations import recommend_categories
from millrace.plans import viewing
from millrace.plans.defaults import FIRST_TEST_DAY
from millrace.plans.statements import expand_shared_queries, load_statement
from millrace.sources.tables import read_table
from tests.building import table, view
from tests.comparing import assert_same_rows, connect_duckdb

TRAIN_TEST_CUTOFF = day_start_epoch(FIRST_TEST_DAY)

TEST_PERIOD_VIEWS_SQL = f"""
    SELECT user_key, event_time, category, spent, liked::INTEGER FROM $view_rows
    WHERE liked IN ('0', '1') AND spent IS NOT NULL AND view_time >= {TRAIN_TEST_CUTOFF}
"""
LIKES_SQL = """
    SELECT user_key, category, view_time FROM $view_rows
    WHERE user_key IS NOT NULL AND category <> '' AND liked = '1' AND view_time IS NOT NULL
"""


def test_scores_all_test_views_without_target_leakage(spark, data_dir):
    scored_df = viewing.like_prediction(spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql(expand_shared_queries(TEST_PERIOD_VIEWS_SQL))
        .fetchall()
    )
    assert_same_rows(scored_df.drop("like_probability"), expected)
    assert scored_df.where("like_probability BETWEEN 0 AND 1").count() == len(expected)

    flip_labels_sql = f"if(try_cast(event_time AS DOUBLE) < {TRAIN_TEST_CUTOFF}, liked, translate(liked, '01', '10'))"
    perturbed_df = read_table(spark, data_dir, "watch_events").withColumn(
        "liked", F.expr(flip_labels_sql)
    )
    rescored_df = score_later_views(perturbed_df, FIRST_TEST_DAY)
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label").collect())


def test_like_probabilities_exceed_auc_threshold_and_are_calibrated(spark, sample_dir):
    scored_df = viewing.like_prediction(spark, sample_dir).toPandas()
    positives = scored_df.label.sum()
    negatives = (1 - scored_df.label).sum()
    rank_sum = scored_df.like_probability.rank()[scored_df.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.76
    assert scored_df.like_probability.mean() == pytest.approx(
        scored_df.label.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "earlier", [[], [view("a", TRAIN_TEST_CUTOFF - 1, "x", liked=1)] * 500]
)
def test_scores_views_with_empty_or_all_positive_training_data(spark, earlier):
    test_views = [
        view("a", TRAIN_TEST_CUTOFF, "x"),
        view(None, TRAIN_TEST_CUTOFF, None, spent="1e300"),
    ]
    scored_df = score_later_views(
        table(spark, "watch_events", [*earlier, *test_views]), FIRST_TEST_DAY
    )
    assert scored_df.where("like_probability BETWEEN 0.5 AND 1").count() == 2


def build_train_test_like_matrices(data_dir):
    """Return boolean viewer-by-category like matrices for the training and test periods."""
    likes = connect_duckdb(data_dir).sql(expand_shared_queries(LIKES_SQL)).df()
    train_likes, test_likes = (
        pd.crosstab(split.user_key, split.category) > 0
        for split in (
            likes[likes.view_time < TRAIN_TEST_CUTOFF],
            likes[likes.view_time >= TRAIN_TEST_CUTOFF],
        )
    )
    return train_likes, test_likes.reindex(
        index=train_likes.index, columns=train_likes.columns, fill_value=False
    )


def rank_top_unliked_categories(scores, liked):
    """Yield (viewer, rank, category, score) for each viewer's top three of all categories not yet liked."""
    for viewer, row in scores.iterrows():
        candidates = row[~liked.loc[viewer]]
        ranked = sorted(
            candidates.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )
        yield from (
            (viewer, rank, *candidate)
            for rank, candidate in enumerate(ranked[:3], start=1)
        )


def test_recommends_highest_scoring_unliked_categories(spark, data_dir):
    likes = (
        connect_duckdb(data_dir)
        .sql(
            f"FROM ({expand_shared_queries(LIKES_SQL)}) WHERE view_time < {TRAIN_TEST_CUTOFF}"
        )
        .df()
    )
    counts = pd.crosstab(likes.user_key, likes.category)
    liked = counts > 0
    groups = liked.groupby((counts - liked.mean() / 2).idxmax(axis=1))
    scores = (groups.transform("sum") + 10 * liked.mean()) / (
        groups.transform("count") + 10
    )

    actual = viewing.category_recommendations(spark, data_dir).collect()
    assert_same_rows(
        [(viewer, rank, score) for viewer, rank, _, score in actual],
        [
            (viewer, rank, score)
            for viewer, rank, _, score in rank_top_unliked_categories(scores, liked)
        ],
    )
    assert (
        len({(viewer, category) for viewer, _, category, _ in actual})
        == len(actual)
        > 0
    )
    for viewer, _, category, score in actual:
        assert not liked.at[viewer, category]
        assert score == pytest.approx(scores.at[viewer, category])


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_likes, test_likes = build_train_test_like_matrices(sample_dir)

    def count_hits(recommendations):
        return sum(
            test_likes.at[viewer, category]
            for viewer, _, category, _ in recommendations
        )

    baseline = rank_top_unliked_categories(
        train_likes * 0 + train_likes.mean(), train_likes
    )
    assert count_hits(
        viewing.category_recommendations(spark, sample_dir).collect()
    ) > 1.2 * count_hits(baseline)


def test_recommendations_avoid_pair_explosion_when_bots_share_many_categories(spark):
    bot_views = spark.range(100_000).selectExpr(
        "explode(array('bot', 'twin'))",
        "'0' AS event_time",
        "string(id) AS category",
        "'5'",
        "'1'",
    )
    human_views = [
        view(viewer, 0, category) for viewer, category in "ax ax ay bx bx by cx".split()
    ]
    views = table(spark, "watch_events", human_views).union(bot_views)
    recommendations = recommend_categories(views, FIRST_TEST_DAY)
    top_ranked_df = recommendations.where("recommendation_rank = 1").select(
        "user_key", "category"
    )
    assert_same_rows(
        top_ranked_df, [("a", "0"), ("b", "0"), ("c", "y"), ("bot", "x"), ("twin", "x")]
    )


def test_steady_state_matches_transition_matrix_power(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(load_statement("shared/moves")).df()
    categories = sorted(set(transitions.from_category))
    counts = pd.crosstab(transitions.from_category, transitions.to_category)
    counts = counts.reindex(index=categories, columns=categories, fill_value=0)
    outgoing_counts = counts.sum(axis=1)
    transition_matrix = counts.div(outgoing_counts, axis=0).fillna(1 / len(categories))
    steady_state = np.linalg.matrix_power(
        0.85 * transition_matrix + 0.15 / len(categories), 256
    )[0]
    expected = zip(categories, outgoing_counts.tolist(), steady_state.tolist())
    assert_same_rows(viewing.category_steady_state(spark, data_dir), expected)
