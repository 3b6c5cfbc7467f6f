"""Equi-joins that broadcast only after a size check and otherwise salt hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import row_bytes, get_shuffle_partitions
from millrace.sources.workspace import materialize

BROADCAST_BYTES = "spark.millrace.join.broadcastBytes"
PAIRS_PER_TILE = "spark.millrace.join.pairsPerTile"

_DEFAULTS = {BROADCAST_BYTES: 64 * 2**20, PAIRS_PER_TILE: 1_000_000}
_TILE_COLUMNS = ("_left_slice", "_right_slice")

# Hot keys to broadcast per shuffle partition. With a value of N, any key beyond the limit produces
# less than 1/N of an average task's join output.
_HOT_KEYS_PER_TASK = 32
_SLICES_PER_TASK = 8
_SAMPLES_PER_TILE_SIDE = 32


@dataclass(frozen=True)
class Lookup:
    """A reusable right side for joins on the keys ``on``, with precomputed size statistics."""

    rows: DataFrame
    on: Sequence[str]
    size: int
    most_per_key: int

    @classmethod
    def measure(cls, df: DataFrame, on: Sequence[str]) -> "Lookup":
        """Compute the size in bytes and the maximum row count per key. Triggers a Spark job."""
        key_stats_df = df.groupBy(_key_hash(on)).agg(F.sum(row_bytes(df)), F.count("*"))
        size_bytes, max_rows_per_key = (
            key_stats_df.toDF("key", "size", "rows")
            .agg(F.sum("size"), F.max("rows"))
            .first()
        )
        return cls(df, on, size_bytes or 0, max_rows_per_key or 0)

    @property
    def is_small(self) -> bool:
        """Whether the lookup is within the broadcast size threshold."""
        return self.size <= _get_int_config(self.rows, BROADCAST_BYTES)

    def narrow(self, left: DataFrame) -> DataFrame:
        """Prefilter ``left`` with a broadcast semi join if the lookup is small enough.

        This avoids processing rows that a later inner join would drop anyway, without a shuffle.
        """
        if not self.is_small:
            return left
        return _join(
            left, F.broadcast(self.rows.select(*self.on)), self.on, "left_semi", None
        )

    def join(
        self, left: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``left`` to this lookup; see ``skew_aware_join``."""
        if how not in ("inner", "left", "left_anti"):
            raise ValueError(f"unsupported join type {how!r}")
        if self.is_small and self.most_per_key**2 <= _get_int_config(
            left, PAIRS_PER_TILE
        ):
            return _join(left, F.broadcast(self.rows), self.on, how, condition)
        hot_keys_df = F.broadcast(
            materialize(_find_hot_keys(left, self.rows, self.on, how == "inner"))
        )
        salted_left = _salt_and_replicate(
            left, hot_keys_df, self.on, own="left", other="right"
        )
        salted_right = _salt_and_replicate(
            self.rows, hot_keys_df, self.on, own="right", other="left"
        )
        return _join(
            salted_left, salted_right, [*self.on, *_TILE_COLUMNS], how, condition
        ).drop(*_TILE_COLUMNS)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on the ``on`` columns, with an optional additional condition.

    ``how`` is ``inner``, ``left`` or ``left_anti``. The right side is measured first and broadcast
    if it is small and no key has a high fan-out. Otherwise hot keys are salted and each pair of
    salt buckets is joined independently. Adaptive query execution alone is not enough: it detects
    skew from a join's input bytes, not its output row count.
    """
    return Lookup.measure(right, on).join(left, how, condition)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run ``skew_aware_join``, materializing the right side first so it is computed only once."""
    return skew_aware_join(df, materialize(lookup_df), on, how, condition)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys`` if it can be broadcast; otherwise return ``df`` as is."""
    return Lookup.measure(keys, keys.columns).narrow(df)


def _get_int_config(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in on}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def _key_hash(on: Sequence[str]) -> Column:
    """Return a fixed-width, null-safe hash of the join key that ignores integer type widths."""
    return F.xxhash64(*(F.col(key).cast("string") for key in on))


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], salt_right: bool
) -> DataFrame:
    """Find the keys with the largest join output and the number of salt buckets for each side.

    Row counts are estimated from a sample and err high. They affect only how work is partitioned.
    """
    pairs_per_tile = _get_int_config(left, PAIRS_PER_TILE)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TILE_SIDE / math.sqrt(pairs_per_tile))

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        sample_df = df.select(*on).sample(fraction, seed=0)
        return sample_df.select(
            _key_hash(on).alias("_key"), F.lit(is_left).alias("is_left")
        )

    sampled_keys_df = sample_keys(left, True).union(sample_keys(right, False))
    key_counts_df = sampled_keys_df.groupBy("_key").agg(
        ((F.count_if("is_left") + 1) / fraction).alias("left_rows"),
        ((F.count_if(~F.col("is_left")) + 1) / fraction).alias("right_rows"),
    )
    pair_count = F.col("left_rows") * F.col("right_rows")
    max_buckets = F.lit(_SLICES_PER_TASK * num_partitions)
    right_buckets = F.lit(1)
    if salt_right:
        right_buckets = F.least(
            F.ceil(F.col("right_rows") / math.sqrt(pairs_per_tile)), max_buckets
        )
    return (
        key_counts_df.filter(pair_count > pairs_per_tile)
        .orderBy(pair_count.desc(), "_key")
        .limit(_HOT_KEYS_PER_TASK * num_partitions)
        .select(
            "_key",
            F.least(
                F.ceil(pair_count / right_buckets / pairs_per_tile), max_buckets
            ).alias("_left_slices"),
            right_buckets.alias("_right_slices"),
        )
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys_df: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket and replicate it for every bucket on the other side.

    The salt is a hash of the row and its partition ID. This distributes large groups of duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    own_buckets = F.coalesce(f"_{own}_slices", F.lit(1))
    other_buckets = F.coalesce(f"_{other}_slices", F.lit(1)).cast("long")
    salted_df = df.join(hot_keys_df, _key_hash(on) == F.col("_key"), "left").select(
        *df.columns,
        F.pmod(row_hash, own_buckets).alias(f"_{own}_slice"),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"_{other}_slice"),
    )
    # Based on input size alone, Spark could still broadcast or coalesce all buckets into one task.
    return salted_df.repartition(
        get_shuffle_partitions(df.sparkSession), *on, *_TILE_COLUMNS
    ).hint("merge")
