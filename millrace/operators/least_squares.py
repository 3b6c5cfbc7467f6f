"""Ordinary least squares from sums of cross products.

Spark aggregates any number of observations into one small Gram matrix per group. Models can then be
fitted on some groups and evaluated on others without another pass over the data.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.workspace import materialize

# Relative variation below this threshold is treated as floating-point noise.
_EPSILON = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``intercept + coefficients @ features``."""

    intercept: float
    coefficients: tuple[float, ...]


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of (1, features..., label), with features and label centered on ``origin``."""

    count: int
    origin: np.ndarray
    sums: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.count + other.count, self.origin, self.sums + other.sums)

    def fit(self, num_features: int | None = None) -> LinearModel | None:
        """Fit on the first ``num_features`` features (default all); None if there is no unique fit."""
        selected = slice(len(self.origin) - 1 if num_features is None else num_features)
        if not self.count or not self._varies()[selected].all():
            return None
        covariance = self._covariance()
        stddev = np.sqrt(np.diag(covariance)[selected])
        correlation = covariance[selected, selected] / np.outer(stddev, stddev)
        if (np.linalg.eigvalsh(correlation) < _EPSILON).any():
            return None
        coefficients = (
            np.linalg.solve(correlation, covariance[selected, -1] / stddev) / stddev
        )
        means = self._means()
        intercept = means[-1] - coefficients @ means[selected]
        return LinearModel(float(intercept), tuple(coefficients.tolist()))

    def ridge(self, penalty: float) -> tuple[float, ...]:
        """Return ridge regression coefficients, defined even for constant features or no data."""
        num_features = len(self.origin) - 1
        if not self.count:
            return (0.0,) * num_features
        covariance = self._covariance()
        regularized = covariance[:-1, :-1] + penalty * np.eye(num_features)
        return tuple(np.linalg.solve(regularized, covariance[:-1, -1]).tolist())

    def mse(self, model: LinearModel | None) -> float | None:
        """Return the model's mean squared error on these observations."""
        if model is None or not self.count:
            return None
        weights = np.zeros(len(self.origin))
        weights[: len(model.coefficients)] = model.coefficients
        weights[-1] = -1
        bias = model.intercept + weights @ self._means()
        return float(max(weights @ self._covariance() @ weights, 0.0) + bias**2)

    def r2(self, model: LinearModel | None) -> float | None:
        """Return R-squared (1 - MSE / label variance), or None if the label is constant."""
        if model is None or not self.count or not self._varies()[-1]:
            return None
        return 1 - self.mse(model) / float(self._covariance()[-1, -1])

    def _means(self) -> np.ndarray:
        return self.origin + self.sums[0, 1:] / self.count

    def _covariance(self) -> np.ndarray:
        offsets = self.sums[0, 1:] / self.count
        return self.sums[1:, 1:] / self.count - np.outer(offsets, offsets)

    def _varies(self) -> np.ndarray:
        tolerance = (
            _EPSILON * np.diag(self.sums)[1:] / self.count
            + (_EPSILON * self.origin) ** 2
        )
        return np.diag(self._covariance()) > tolerance


def compute_moments_by_group(
    stats_df: DataFrame, group_col: str, feature_cols: Sequence[str], label_col: str
) -> defaultdict[Hashable, Moments]:
    """Compute moments per value of a low-cardinality column; absent groups get empty moments.

    Each input row holds the means of ``weight`` observations. If a column varies within those
    observations, independently of the others, ``NAME_variance`` holds its population variance.
    """
    columns = [*feature_cols, label_col]
    variance_cols = [
        f"{name}_variance" for name in columns if f"{name}_variance" in stats_df.columns
    ]
    stats_df = materialize(
        stats_df.select(group_col, "weight", *columns, *variance_cols)
    )
    origin = np.array(
        [mean or 0.0 for mean in stats_df.select(*map(F.avg, columns)).first()]
    )
    terms = [
        "1D",
        *(f"(`{name}` - {float(center)!r}D)" for name, center in zip(columns, origin)),
    ]
    upper_indices = np.triu_indices(len(terms))

    def build_product_sum(i: int, j: int) -> str:
        variance_col = f"{columns[i - 1]}_variance"
        variance_term = (
            f" + `{variance_col}`"
            if 0 < i == j and variance_col in variance_cols
            else ""
        )
        return f"sum(weight * ({terms[i]} * {terms[j]}{variance_term}))"

    product_sums = F.expr(f"array({', '.join(map(build_product_sum, *upper_indices))})")
    shape = (len(terms), len(terms))
    moments = defaultdict(lambda: Moments(0, origin, np.zeros(shape)))
    for key, count, values in (
        stats_df.groupBy(group_col).agg(F.sum("weight"), product_sums).collect()
    ):
        sums = np.zeros(shape)
        sums[upper_indices] = sums.T[upper_indices] = values
        moments[key] = Moments(count, origin, sums)
    return moments


def compute_moments(
    stats_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Moments:
    """Compute moments over the entire DataFrame; see ``compute_moments_by_group``."""
    return compute_moments_by_group(
        stats_df.withColumn("_all", F.lit(0)), "_all", feature_cols, label_col
    )[0]
