"""Stratified sampling of same-second usage and temperature pairs, without computing the full join.

Each second's quota within a temperature band is derived from row counts alone. A quota of n needs
at most n readings and n polls from that second, so only those are joined. Every step samples
uniformly, so all pairs in a band have the same inclusion probability.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.analytics.same_second import prepare_join_inputs
from millrace.functions.numbers import floor_to
from millrace.operators.joins import skew_aware_join
from millrace.operators.ordering import top_n_per_group
from millrace.operators.sequences import cumulative_window
from millrace.sources.workspace import materialize

_BAND_SECOND_KEYS = ["band_low", "read_time"]


def sample_scatter_points(
    readings: DataFrame,
    polls: DataFrame,
    city_key: str,
    per_band: int = 200,
    band_degrees: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``per_band`` pairs from each temperature band. Both inputs need a ``row_id``."""
    valid_readings, city_polls = prepare_join_inputs(readings, polls, city_key)
    valid_readings = valid_readings.select(
        "read_time", "meter_key", "usage_kwh", "row_id"
    )
    band = floor_to("temp_f", band_degrees).alias("band_low")
    city_polls = city_polls.select(
        band, "read_time", "temp_f", F.expr("row_id AS poll_id")
    )
    quotas = materialize(
        _allocate_sample_quotas(valid_readings, city_polls, per_band, seed)
    )

    def sample_to_quota(df: DataFrame, *id_cols: str) -> DataFrame:
        sort_hash = F.xxhash64(*id_cols, "band_low", F.lit(seed))
        ranked = top_n_per_group(df, _BAND_SECOND_KEYS, [sort_hash], per_band, "place")
        return ranked.filter("place <= quota").drop("place")

    sampled_readings = sample_to_quota(
        skew_aware_join(valid_readings, quotas, ["read_time"]), "row_id"
    )
    sampled_polls = sample_to_quota(
        skew_aware_join(city_polls, quotas, _BAND_SECOND_KEYS), "poll_id"
    )
    pairs = sample_to_quota(
        sampled_readings.join(sampled_polls, quotas.columns), "row_id", "poll_id"
    )
    return pairs.select(
        "band_low", "band_pairs", "meter_key", "read_time", "temp_f", "usage_kwh"
    )


def _allocate_sample_quotas(
    readings: DataFrame, polls: DataFrame, per_band: int, seed: int
) -> DataFrame:
    """Return each band and second with a nonzero ``quota``, plus the band's total ``band_pairs``.

    Uses systematic sampling: a band's pairs are ordered by second and selected at equal intervals
    from a random offset.
    """
    reading_counts = readings.groupBy("read_time").agg(F.count("*").alias("readings"))
    poll_counts = polls.groupBy(*_BAND_SECOND_KEYS).agg(F.count("*").alias("polls"))
    joined_counts = poll_counts.join(reading_counts, "read_time")
    pair_count = F.col("readings") * F.col("polls")
    # Each window partition has at most one row per second, regardless of data volume.
    band_window = Window.partitionBy("band_low")
    total_pairs = F.sum(pair_count).over(band_window)
    cumulative_pairs = F.sum(pair_count).over(
        cumulative_window(band_window.orderBy("read_time"))
    )
    random_offset = F.pmod(F.xxhash64("band_low", F.lit(seed)), total_pairs)

    def count_samples_before(position: Column) -> Column:
        scaled = (
            position.cast("decimal(20)")
            * F.least(total_pairs, F.lit(per_band)).cast("int")
            + random_offset
        )
        return F.call_function("div", scaled, total_pairs)

    quota = count_samples_before(cumulative_pairs) - count_samples_before(
        cumulative_pairs - pair_count
    )
    return joined_counts.select(
        *_BAND_SECOND_KEYS, total_pairs.alias("band_pairs"), quota.alias("quota")
    ).filter("quota > 0")
