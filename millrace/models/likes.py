"""Predict the probability that a view is liked.

The log-odds of a like are an intercept plus one effect each for watch time, category and viewer.
The effects are fitted in that order, each on the residuals of the previous ones, and are shrunk
towards zero for values with few views; unseen values have no effect. Effects are stored as
DataFrames, so the model scales to any number of viewers.
"""

import math
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.analytics.views import (
    is_like,
    select_views_with_valid_time,
    parse_watch_seconds,
)
from millrace.functions.clock import day_start_epoch
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join
from millrace.sources.workspace import materialize


@dataclass(frozen=True)
class LikeModel:
    """An additive log-odds model with an intercept and one ``effect`` lookup table per factor."""

    base: float
    effects: dict[str, DataFrame]
    max_seconds: int

    @classmethod
    def fit(
        cls, views: DataFrame, max_seconds: int = 60, prior_views: int = 25
    ) -> "LikeModel":
        """Fit on ``get_labelled_views`` output, in one pass for viewers and one for other factors.

        Watch times above ``max_seconds`` share one effect, as do negative ones. Each effect is
        smoothed with ``prior_views`` pseudo-observations at the like rate predicted without it.
        """
        binned_views = _with_whole_seconds(views, max_seconds)
        observations = binned_views.selectExpr("*", "1 AS views", "label AS likes")
        grouped_counts = materialize(
            observations.groupBy("whole_seconds", "category").agg(
                F.sum("views").alias("views"), F.sum("likes").alias("likes")
            )
        )
        total_views, total_likes = (
            value or 0
            for value in grouped_counts.agg(F.sum("views"), F.sum("likes")).first()
        )
        model = cls(
            math.log((total_likes + 1) / (total_views - total_likes + 1)),
            {},
            max_seconds,
        )
        for factor, df in (
            ("whole_seconds", grouped_counts),
            ("category", grouped_counts),
            ("user_key", observations),
        ):
            effect = _compute_residual_log_odds(
                model._score(filter_not_null(df, factor)), factor, prior_views
            )
            model = replace(
                model, effects={**model.effects, factor: materialize(effect)}
            )
        return model

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``like_probability`` to rows with a viewer, a category and ``watch_seconds``."""
        return self._score(_with_whole_seconds(views, self.max_seconds)).drop(
            "whole_seconds"
        )

    def _score(self, df: DataFrame) -> DataFrame:
        scored = df.withColumn("log_odds", F.lit(self.base))
        for factor, effects in self.effects.items():
            joined = skew_aware_join(scored, effects, [factor], "left")
            scored = joined.selectExpr(
                *df.columns, "log_odds + coalesce(effect, 0D) AS log_odds"
            )
        return scored.selectExpr(
            *df.columns, "1 / (1 + exp(-log_odds)) AS like_probability"
        )


def get_labelled_views(views: DataFrame) -> DataFrame:
    """Return views with a valid timestamp, a numeric watch time and a ``label`` of 0 or 1."""
    valid_views = select_views_with_valid_time(
        views.filter(F.col("liked").isin("0", "1")),
        "user_key",
        "event_time",
        "category",
        parse_watch_seconds().alias("watch_seconds"),
        is_like().cast("int").alias("label"),
    )
    return filter_not_null(valid_views, "watch_seconds")


def score_later_views(views: DataFrame, start_date: date) -> DataFrame:
    """Train on views before ``start_date`` and score those on or after it."""
    labelled = get_labelled_views(views)
    is_train = F.col("view_time") < day_start_epoch(start_date)
    model = LikeModel.fit(labelled.filter(is_train))
    return model.predict(labelled.filter(~is_train).drop("view_time"))


def _with_whole_seconds(views: DataFrame, max_seconds: int) -> DataFrame:
    clipped_seconds = F.greatest(
        F.least("watch_seconds", F.lit(max_seconds)), F.lit(-1)
    )
    return views.withColumn("whole_seconds", F.floor(clipped_seconds))


def _compute_residual_log_odds(
    scored: DataFrame, factor: str, prior_views: int
) -> DataFrame:
    """Compute smoothed observed log-odds minus predicted log-odds for each value of ``factor``."""
    expected_rate = F.sum(F.col("views") * F.col("like_probability")) / F.sum("views")
    smoothed_rate = (F.sum("likes") + prior_views * expected_rate) / (
        F.sum("views") + prior_views
    )
    return scored.groupBy(factor).agg(
        (_log_odds(smoothed_rate) - _log_odds(expected_rate)).alias("effect")
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
