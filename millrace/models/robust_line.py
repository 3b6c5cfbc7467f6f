"""Robust linear regression of usage on temperature using Huber loss.

MLlib's Huber regression estimates its own scale, so it cannot use a fixed threshold. This module
aggregates the pairs once, by temperature and narrow usage bin. Each pass over the bins evaluates
several candidate fits: Newton steps, which converge quickly, and iteratively reweighted least
squares (IRLS) steps, which never increase the loss.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.analytics.same_second import prepare_join_inputs
from millrace.operators.frames import create_literal_df
from millrace.operators.joins import skew_aware_join, prefilter_by_keys
from millrace.sources.workspace import materialize

_SCHEMA = "pair_count bigint, slope double, intercept double, mean_loss double"
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500

# A bin's mean and variance give its exact loss unless it straddles the threshold. Even then, bins
# this narrow keep the error below one part in ten million.
_BINS_PER_THRESHOLD = 2048


@dataclass(frozen=True)
class _CandidateFit:
    """A candidate line (centred intercept, slope) with its loss, negative gradient and Hessian."""

    line: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    curvature_bound: np.ndarray

    def newton_step(self) -> np.ndarray:
        return np.linalg.pinv(self.curvature) @ self.descent

    def is_minimum(self) -> bool:
        squared_decrement = self.descent @ self.newton_step()
        return (
            np.linalg.matrix_rank(self.curvature) == 2
            and squared_decrement <= _TOLERANCE * self.loss
        )

    def next_lines(self) -> list[np.ndarray]:
        newton_step = self.newton_step()
        irls_step = np.linalg.pinv(self.curvature_bound) @ self.descent
        damped_step = (
            np.linalg.pinv(self.curvature + self.curvature_bound / 16) @ self.descent
        )
        return [self.line + step for step in (newton_step, damped_step, irls_step)]


def fit_robust_line(
    readings: DataFrame, polls: DataFrame, city_key: str, threshold: float = 0.03
) -> DataFrame:
    """Fit a Huber regression on all pairs of readings and polls from the same second.

    Residuals beyond ``threshold`` are penalized linearly rather than quadratically.
    """
    join_inputs = prepare_join_inputs(readings, polls, city_key)
    points = materialize(
        _aggregate_binned_pairs(*join_inputs, bin_width=threshold / _BINS_PER_THRESHOLD)
    )
    pair_count, has_x_variance, x_mean, level = points.selectExpr(
        "coalesce(sum(weight), 0)",
        "max(x) > min(x)",
        "avg(x)",
        "sum(weight * y) / sum(weight)",
    ).first()
    result = (pair_count, None, None, None)
    if has_x_variance:
        best_fit = _minimize_loss(
            points.withColumn("x", F.col("x") - x_mean), level, threshold
        )
        level, slope = best_fit.line.tolist()
        result = (pair_count, slope, level - slope * x_mean, best_fit.loss / pair_count)
    return create_literal_df(readings.sparkSession, [result], _SCHEMA)


def _aggregate_binned_pairs(
    usages: DataFrame, temperatures: DataFrame, bin_width: float
) -> DataFrame:
    """Compute ``weight``, mean usage ``y`` and ``variance`` per temperature ``x`` and usage bin."""
    poll_counts = materialize(temperatures.groupBy("read_time", "temp_f").count())
    bin_centre = F.rint(F.col("usage_kwh") / bin_width) * bin_width
    offset = F.col("usage_kwh") - bin_centre
    sum_terms = {"weight": F.lit(1), "offsets": offset, "squares": offset * offset}
    bins = (
        prefilter_by_keys(usages, poll_counts.select("read_time"))
        .groupBy("read_time", bin_centre.alias("centre"))
        .agg(*(F.sum(term).alias(name) for name, term in sum_terms.items()))
    )
    return (
        skew_aware_join(bins, poll_counts, ["read_time"])
        .groupBy("temp_f", "centre")
        .agg(*(F.sum(F.col("count") * F.col(name)).alias(name) for name in sum_terms))
        .selectExpr(
            "temp_f AS x",
            "weight",
            "centre + offsets / weight AS y",
            "greatest(squares / weight - pow(offsets / weight, 2), 0D) AS variance",
        )
    )


def _minimize_loss(points: DataFrame, level: float, threshold: float) -> _CandidateFit:
    best_fit = _select_best_fit([np.array([level, 0.0])], points, threshold)
    for _ in range(_MAX_ITERATIONS):
        if best_fit.is_minimum():
            return best_fit
        candidate_fit = _select_best_fit(best_fit.next_lines(), points, threshold)
        if candidate_fit.loss >= best_fit.loss * (1 - _TOLERANCE):
            return best_fit
        best_fit = candidate_fit
    raise ArithmeticError(
        f"the robust fit did not converge in {_MAX_ITERATIONS} passes"
    )


def _select_best_fit(
    lines: list[np.ndarray], points: DataFrame, threshold: float
) -> _CandidateFit:
    """Evaluate all candidate lines in one pass and return the fit with the lowest loss."""
    candidates = F.posexplode(F.lit([line.tolist() for line in lines])).alias(
        "trial", "line"
    )
    threshold_sql = f"{threshold!r}D"
    loss_terms = (
        points.select("*", candidates)
        .withColumn("error", F.expr("y - line[0] - line[1] * x"))
        .withColumn(
            "clipped",
            F.expr(f"greatest(-{threshold_sql}, least({threshold_sql}, error))"),
        )
        .withColumn("spread", F.expr("if(clipped = error, variance, 0D)"))
        .selectExpr(
            "trial",
            "x",
            "weight * (clipped * (error - clipped / 2) + spread / 2) AS loss",
            "weight * clipped AS pull",
            "if(clipped = error, weight, 0D) AS inlier",
            "if(clipped = error, weight, weight * clipped / error) AS reweighted",
        )
    )
    matrix_template = (
        "array(array(sum({0}), sum({0} * x)), array(sum({0} * x), sum({0} * x * x)))"
    )
    candidate_stats = loss_terms.groupBy("trial").agg(
        F.sum("loss").alias("loss"),
        F.expr("array(sum(pull), sum(pull * x))"),
        F.expr(matrix_template.format("inlier")),
        F.expr(matrix_template.format("reweighted")),
    )
    best_index, loss, *derivatives = min(
        candidate_stats.collect(), key=lambda row: (row.loss, row.trial)
    )
    return _CandidateFit(lines[best_index], loss, *map(np.array, derivatives))
