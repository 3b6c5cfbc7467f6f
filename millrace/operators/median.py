"""Exact medians for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task. This module uses two
passes: the first builds a fine-grained histogram to locate the median bin, and the second ranks
only the values in that bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import skew_aware_join
from millrace.operators.sequences import with_running_sum
from millrace.sources.workspace import materialize

_BINS_PER_DOUBLING = 16
_BLOCKS_PER_BIN = 4096

# Offset that shifts log2 of every positive double above zero.
_EXPONENT_BIAS = 1100


def summarize(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``count``, ``mean``, ``median`` and ``max`` per group. Inputs must be non-null."""
    binned_df = df.select(*keys, value, _bin_index(F.col(value)).alias("bin"))
    histogram_df = materialize(
        binned_df.groupBy(*keys, "bin").agg(
            F.count("*").alias("count"),
            F.sum(value).alias("sum"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    stats_df = histogram_df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        (F.sum("sum") / F.sum("count")).alias("mean"),
        F.max("max").alias("max"),
    )
    median_values_df = _find_median_values(
        binned_df, _find_median_bins(histogram_df, keys), keys, value
    )
    medians_df = median_values_df.groupBy(*keys).agg(F.avg(value).alias("median"))
    return stats_df.join(medians_df, list(keys)).select(
        *keys, "count", "mean", "median", "max"
    )


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. There are under 70,000 bins."""
    magnitude = F.floor((F.log2(F.abs(value)) + _EXPONENT_BIAS) * _BINS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _contains_median_rank(last_rank: Column) -> Column:
    """Check if the ``count`` ranks ending at ``last_rank`` include a median rank of ``size`` rows."""
    return F.col("size").between(2 * (last_rank - F.col("count")), 2 * last_rank)


def _find_median_bins(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    ranked_df = histogram_df.withColumns(
        {
            "size": F.sum("count").over(group_window),
            "below": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
        }
    )
    return ranked_df.filter(
        _contains_median_rank(F.col("below") + F.col("count"))
    ).drop("count", "sum")


def _find_median_values(
    binned_df: DataFrame, median_bins_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    bin_keys = [*keys, "bin"]
    candidates_df = skew_aware_join(binned_df, median_bins_df, bin_keys)
    counts_df = materialize(candidates_df.groupBy(*candidates_df.columns).count())
    block = F.coalesce(F.width_bucket(value, "min", "max", _BLOCKS_PER_BIN), F.lit(0))
    ranked_df = with_running_sum(
        counts_df, bin_keys, value, block, "count", "rank_in_bin"
    )
    return ranked_df.filter(
        _contains_median_rank(F.col("below") + F.col("rank_in_bin"))
    )
