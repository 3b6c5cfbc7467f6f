"""Weighted allocation over any number of parties: capped shares and integer seat apportionment."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.keys import group_size, salted_join
from millrace.operators.frames import get_shuffle_partitions
from millrace.operators.ordering import with_exclusive_prefix_sum
from millrace.sources.workspace import materialize

_STEPS_PER_CHUNK = 2**16


def allocate_capped_shares(
    parties: DataFrame, amount: float, weight: Column, cap: Column
) -> Column:
    """Return each party's weighted share of ``amount``, redistributing any excess over ``cap``.

    Each iteration runs one aggregation. Weights are rounded to twelve decimal places so that their
    sum does not depend on row order. Null and negative weights are treated as 0.
    """
    weight = F.greatest(weight, F.lit(0)).cast("decimal(28, 12)")
    share, prev_num_capped = F.lit(0.0), -1
    while True:
        exceeds_cap = share > cap
        num_capped, capped_total, uncapped_weight = parties.agg(
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, cap)),
            F.sum(F.when(~exceeds_cap, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(share, cap)
        share = (
            (amount - (capped_total or 0))
            * weight.cast("double")
            / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def apportion_sainte_lague(
    parties: DataFrame, house: int, shard_seats: int
) -> DataFrame:
    """Allocate ``house`` seats to the highest quotients votes / (2 * seats + 1), shard by shard.

    ``parties`` is a materialized table of ``party`` and ``votes``; ties go to the lowest ``party``.
    Returns ``seats`` per ``shard`` and ``party``, plus the seats ``used`` in earlier shards.
    Rounding errors do not accumulate: every prefix of the shards is itself an apportionment.

    Quotients are bucketed into bands, in which a party's seats are counted without enumerating
    them. Seats are ranked individually only in bands that span a shard boundary.
    """
    band_seats = materialize(
        _count_seats_per_band(parties.filter(F.col("votes") > 0), house, shard_seats)
    )
    used = F.col("used")
    seats = F.col("seats")
    rank = F.col("total_before")
    shard = integer_divide(rank, F.lit(shard_seats))
    band_totals = band_seats.groupBy("band").agg(
        F.sum(seats).alias("seats"), group_size()
    )
    boundary_bands = materialize(
        with_exclusive_prefix_sum(band_totals, ["band"], "seats")
        .filter(rank + seats > F.least((shard + 1) * shard_seats, F.lit(house)))
        .select("band", "group_size", F.lit(True).alias("contested"))
    )
    seats_per_row = F.when(F.col("contested"), 1).otherwise(seats)
    candidate_seats = salted_join(
        band_seats, boundary_bands, "band", "party", "left"
    ).select(
        "band",
        "party",
        "votes",
        F.explode(F.sequence(used, used + seats - 1, seats_per_row)).alias("used"),
        seats_per_row.alias("seats"),
    )
    quotient = F.col("votes") / (2 * used + 1)
    return (
        with_exclusive_prefix_sum(
            candidate_seats, ["band", quotient.desc(), "party"], "seats"
        )
        .filter(rank < house)
        .groupBy(shard.alias("shard"), "party")
        .agg(F.min(used).alias("used"), F.sum(seats).alias("seats"))
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, exact for all longs."""
    return F.call_function("div", dividend, divisor)


def _count_seats_per_band(
    parties: DataFrame, house: int, shard_seats: int
) -> DataFrame:
    """Return each party's non-zero ``seats`` per ``band`` and the seats ``used`` in earlier bands.

    The band width, in seats, trades the number of output rows against the number of seats ranked
    individually. It is irrational so that tied quotients do not fall on a band boundary.
    """
    num_parties, total_votes = parties.agg(F.count("*"), F.sum("votes")).first()
    band_width = math.sqrt(math.pi * shard_seats * min(num_parties or 1, shard_seats))
    # Rounding can cost each party half a seat, so extend the bands that far past the seat total.
    num_bands = F.lit(math.ceil((house + num_parties / 2 + 1) / band_width))
    seats_per_band = F.col("votes") * (band_width / (total_votes or 1))
    step = F.col("step")

    def count_seats_before(band: Column) -> Column:
        return F.floor(band * seats_per_band + 0.5)

    # Generate one row per seat for small parties and one row per band for large ones.
    is_small = seats_per_band < 1
    band_columns = {
        "band": F.when(is_small, F.floor((step + 0.5) / seats_per_band)).otherwise(
            step
        ),
        "used": F.when(is_small, step).otherwise(count_seats_before(step)),
        "seats": F.when(is_small, 1).otherwise(
            count_seats_before(step + 1) - count_seats_before(step)
        ),
    }
    steps = _explode_steps(
        parties, F.when(is_small, count_seats_before(num_bands)).otherwise(num_bands)
    )
    return (
        steps.withColumns(band_columns)
        .select("party", "votes", *band_columns)
        .filter(F.col("seats") > 0)
    )


def _explode_steps(parties: DataFrame, num_steps: Column) -> DataFrame:
    """Explode each party to one row per ``step`` in [0, num_steps), chunked for parallelism."""
    chunk_start = F.col("first")
    chunk_starts = F.sequence(F.lit(0), num_steps - 1, F.lit(_STEPS_PER_CHUNK))
    steps = F.sequence(
        chunk_start, F.least(chunk_start + _STEPS_PER_CHUNK, num_steps) - 1
    )
    return (
        parties.filter(num_steps > 0)
        .withColumn("first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(parties.sparkSession), "party", "first")
        .withColumn("step", F.explode(steps))
    )
