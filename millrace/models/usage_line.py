"""Linear regression of usage on one city's temperature, over reading-poll pairs joined by second.

The pairs for each second are the cross product of its readings and polls, so the count, mean and
variance of each side are sufficient statistics. Models are fitted and evaluated from these.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.analytics.same_second import prepare_join_inputs
from millrace.operators.frames import create_literal_df
from millrace.operators.identity import uniform_draw
from millrace.operators.joins import skew_aware_join
from millrace.operators.least_squares import (
    Moments,
    compute_moments_by_group,
    compute_moments,
)
from millrace.sources.versioned import VersionedTable

_LINE_SCHEMA = (
    "pair_count bigint, slope double, intercept double, mse double, r2 double"
)
_REPORT_SCHEMA = """
    pair_count bigint, train_count bigint, test_count bigint, slope double, intercept double,
    train_r2 double, test_r2 double, test_mse double
"""


@dataclass(frozen=True)
class UsageLine:
    """A regression line and its metrics. With under two distinct temperatures, only the count is set."""

    pair_count: int
    slope: float | None = None
    intercept: float | None = None
    mse: float | None = None
    r2: float | None = None

    @classmethod
    def fit(cls, readings: DataFrame, polls: DataFrame, city_key: str) -> "UsageLine":
        """Fit the model on all reading-poll pairs."""
        usage_df, temperature_df = prepare_join_inputs(readings, polls, city_key)
        stats_df = _join_aggregates(
            _aggregate_per_second(usage_df, "usage_kwh"),
            _aggregate_per_second(temperature_df, "temp_f"),
        )
        return cls.from_moments(compute_moments(stats_df, ["temp_f"], "usage_kwh"))

    @classmethod
    def from_moments(cls, moments: Moments) -> "UsageLine":
        """Fit the model from precomputed moments."""
        model = moments.fit()
        if model is None:
            return cls(moments.count)
        (slope,) = model.coefficients
        return cls(
            moments.count, slope, model.intercept, moments.mse(model), moments.r2(model)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UsageLine | None":
        """Load the latest model saved at ``path``, or return None if there is none."""
        row = VersionedTable(spark, path, _LINE_SCHEMA).read().first()
        return cls(*row) if row else None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the current version at ``path``."""
        VersionedTable(spark, path, _LINE_SCHEMA).replace(self.to_frame(spark))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return create_literal_df(spark, [astuple(self)], _LINE_SCHEMA)

    def predict(self, temp_col: str = "temp_f") -> Column:
        """Predict usage from a temperature column; null if no model could be fitted."""
        return F.lit(self.intercept) + F.lit(self.slope) * F.col(temp_col).cast(
            "double"
        )


class Holdout:
    """A reproducible random train/test split of reading-poll pairs. Inputs need a ``row_id``.

    Each reading and poll is hashed to a digit, and their sum modulo 10 assigns the pair to a split.
    Assignments are pairwise independent, yet each second aggregates to at most 100 groups of pairs.
    """

    def __init__(
        self,
        readings: DataFrame,
        polls: DataFrame,
        city_key: str,
        train_tenths: int = 7,
        seed: int = 0,
    ) -> None:
        usage_df, temperature_df = prepare_join_inputs(readings, polls, city_key)
        digit = F.floor(uniform_draw(seed) * 10)
        self._usages = usage_df.select(
            "meter_key", "read_time", "usage_kwh", digit.alias("digit")
        )
        self._temperatures = temperature_df.select(
            "read_time", "temp_f", digit.alias("poll_digit")
        )
        self._is_train = (F.col("digit") + F.col("poll_digit")) % 10 < train_tenths

    def report(self) -> DataFrame:
        """Fit on the training split and return the coefficients with train and test metrics."""
        moments_by_split = self._moments_by_side()
        train = moments_by_split[True]
        test = moments_by_split[False]
        line = UsageLine.from_moments(train)
        model = train.fit()
        counts = (train.count + test.count, train.count, test.count)
        row = (
            *counts,
            line.slope,
            line.intercept,
            line.r2,
            test.r2(model),
            test.mse(model),
        )
        return create_literal_df(self._usages.sparkSession, [row], _REPORT_SCHEMA)

    def predictions(self) -> DataFrame:
        """Return each pair with its usage as ``label``, its split and the trained model's prediction."""
        line = UsageLine.from_moments(self._moments_by_side()[True])
        return skew_aware_join(self._usages, self._temperatures, ["read_time"]).select(
            "meter_key",
            "read_time",
            "temp_f",
            F.col("usage_kwh").alias("label"),
            self._is_train.alias("is_train"),
            line.predict().alias("prediction"),
        )

    def _moments_by_side(self) -> Mapping[bool, Moments]:
        stats_df = _join_aggregates(
            _aggregate_per_second(self._usages, "usage_kwh", "digit"),
            _aggregate_per_second(self._temperatures, "temp_f", "poll_digit"),
        ).withColumn("is_train", self._is_train)
        return compute_moments_by_group(stats_df, "is_train", ["temp_f"], "usage_kwh")


def _aggregate_per_second(df: DataFrame, value: str, *keys: str) -> DataFrame:
    return df.groupBy("read_time", *keys).agg(
        F.count("*").alias(f"{value}_count"),
        F.avg(value).alias(value),
        F.var_pop(value).alias(f"{value}_variance"),
    )


def _join_aggregates(usage_df: DataFrame, temperature_df: DataFrame) -> DataFrame:
    pair_count = F.col("usage_kwh_count") * F.col("temp_f_count")
    return usage_df.join(temperature_df, "read_time").withColumn("weight", pair_count)
