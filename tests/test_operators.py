"""Test the generic operators against brute-force results on inputs with one hot key."""

import statistics
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.analytics.audience import generate_category_pairs
from millrace.operators.frames import create_literal_df, estimate_size_in_bytes
from millrace.operators.identity import uniform_draw, with_row_ids
from millrace.operators.joins import BROADCAST_BYTES, PAIRS_PER_TILE, skew_aware_join
from millrace.operators.median import summarize
from millrace.operators.ordering import (
    with_global_row_number,
    top_n_per_group,
    with_exclusive_prefix_sum,
)
from millrace.operators.random_walk import stationary_shares
from millrace.operators.sequences import with_next_value, with_running_sum
from millrace.operators.timeline import as_of_join, interpolate
from millrace.sources.workspace import materialize
from tests.building import make_df, get_physical_plan
from tests.comparing import assert_same_rows


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def get_partition_sizes(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_skew_aware_join_matches_plain_join(spark, configure, how, broadcast_bytes):
    configure({BROADCAST_BYTES: broadcast_bytes, PAIRS_PER_TILE: 30})
    rng, keys = Random(1), [1] * 5 + [2, 3, 4, None]
    left = make_df(
        spark, "k int, a int", [(rng.choice([*keys, 8]), n % 50) for n in range(150)]
    )
    right = make_df(
        spark, "k long, b int", [(rng.choice([*keys, 9]), n % 20) for n in range(60)]
    )
    condition = F.col("a") < F.col("b")
    expected = left.join(right, (left.k == right.k) & condition, how).drop(right.k)
    assert_same_rows(
        skew_aware_join(left, right, ["k"], how, condition), expected.collect()
    )


@pytest.mark.parametrize("content, partitions", [("id", 1), ("'a copy'", 100)])
def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, configure, many_tasks, content, partitions
):
    configure({BROADCAST_BYTES: 0, PAIRS_PER_TILE: 4000})
    left = spark.range(3000, numPartitions=partitions).selectExpr(
        "1 AS k", f"{content} AS a"
    )
    right = make_df(spark, "k int, b int", [(1, n) for n in range(300)])
    sizes = get_partition_sizes(skew_aware_join(left, right, ["k"]))
    assert sum(sizes) == 900_000
    assert max(sizes) < 900_000 / 4


def test_category_pairs_of_one_small_group_span_partitions_by_default(spark):
    taste_df = spark.range(5000, numPartitions=1).selectExpr(
        "'bot' AS taste", "id AS category"
    )
    sizes = get_partition_sizes(generate_category_pairs(materialize(taste_df)))
    assert sum(sizes) == 5000 * 4999 // 2 and max(sizes) < sum(sizes) / 3


def test_size_estimate_accounts_for_long_strings(spark):
    assert (
        estimate_size_in_bytes(make_df(spark, "s string", [["é" * 5000], [None]]))
        > 10_000
    )
    assert estimate_size_in_bytes(make_df(spark, "s string", [])) == 0
    with pytest.raises(TypeError):
        estimate_size_in_bytes(make_df(spark, "a array<int>", []))


def test_literal_df_preserves_precision(spark):
    rows = [(2**62 + 1, 0.1 + 0.2, 'a "é"', True), (None, None, None, None)]
    assert (
        create_literal_df(
            spark, rows, "n long, x double, s string, b boolean"
        ).collect()
        == rows
    )


def test_global_row_number_across_partitions(spark, many_tasks):
    values = Random(2).sample(range(5000), 700)
    numbered_df = with_global_row_number(
        make_df(spark, "v int", zip([*values, None])), [F.desc("v")], "n"
    )
    sorted_values = [*sorted(values, reverse=True), None]
    assert_same_rows(
        numbered_df, [(value, n) for n, value in enumerate(sorted_values, start=1)]
    )


def test_exclusive_prefix_sum_across_partitions(spark, many_tasks):
    values = [Random(n).randrange(60) for n in range(300)]
    df = make_df(spark, "v int, w long", [(value, value % 7) for value in values])
    expected = [
        (
            value,
            value % 7,
            sum(v % 7 for v in values if v < value),
            values.count(value),
            tie_index,
        )
        for value in set(values)
        for tie_index in range(values.count(value))
    ]
    assert_same_rows(with_exclusive_prefix_sum(df, ["v"], "w"), expected)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("k", F.col("id") % 2), ["k"], ["id"], 2, "n"
    )
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_next_value_and_running_sum_cross_block_boundaries(spark):
    rng = Random(3)
    times = {
        "hot": sorted(rng.sample(range(-500, 500), 300)),
        "sparse": [-400, 7, 300],
        "one": [0],
    }
    df = make_df(
        spark, "k string, t long", [(key, t) for key in times for t in times[key]]
    )
    block = F.floor(F.col("t") / 10)
    assert_same_rows(
        with_next_value(df, ["k"], ["t"], block, "t", "next"),
        [
            (key, *pair)
            for key, ts in times.items()
            for pair in zip(ts, [*ts[1:], None])
        ],
    )
    assert_same_rows(
        with_running_sum(df, ["k"], "t", block, "t", "sum"),
        [(key, *pair) for key, ts in times.items() for pair in zip(ts, accumulate(ts))],
    )


def test_running_sum_with_whole_keys_avoids_extra_shuffle(spark):
    rows = [(key, t, t if t % 7 else None) for key in "ab" for t in range(-70, 90, 3)]
    df = make_df(spark, "k string, t long, v long", rows).repartition("k")
    args = df, ["k"], "t", F.floor(F.col("t") / 5), "v", "sum"
    result_df = with_running_sum(*args, whole_keys=True)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_same_rows(result_df, with_running_sum(*args).collect())


def test_as_of_join_and_interpolation(spark):
    times = [-86_500, -86_399, -1000, -1, 0, 1, 299, 300, 1000, 1701, 5000]
    values = [float(n * n % 7) for n in range(len(times))]
    points_df = make_df(
        spark, "k string, at long, v double", [("a", *p) for p in zip(times, values)]
    )
    lookup_times = [*range(-1100, 5800), *range(-86_600, -86_300)]
    unmatched = [("b", 0), (None, 0), ("a", None)]
    df = make_df(
        spark, "k string, t int", [*(("a", t) for t in lookup_times), *unmatched]
    )
    column_args = {"key": "k", "row_time": "t", "point_time": "at"}

    def get_latest_point(t):
        return max(
            (p for p in zip(times, values) if 0 <= t - p[0] <= 600),
            default=(None, None),
        )

    def get_interpolated_value(t):
        is_covered = t in times or any(
            a < t < b <= a + 700 for a, b in zip(times, times[1:])
        )
        return float(np.interp(t, times, values)) if is_covered else None

    assert_same_rows(
        as_of_join(df, points_df, **column_args, max_age=600),
        [
            *(("a", t, *get_latest_point(t)) for t in lookup_times),
            *((*row, None, None) for row in unmatched),
        ],
    )
    assert_same_rows(
        interpolate(df, points_df, **column_args, value="v", max_gap=700),
        [
            *(("a", t, get_interpolated_value(t)) for t in lookup_times),
            *((*row, None) for row in unmatched),
        ],
    )


def test_exact_median(spark):
    rng = Random(4)
    groups = {
        "one": [3.0],
        "far apart": [-1e-300, 1e300],
        "around zero": [-2.0, -0.0, 0.0, 5e-324, 4.0, 9.0],
        "copies": [0.25] * 100 + [0.5] * 100,
        "crowded": [1 + rng.random() * 1e-9 for _ in range(500)],
        **{f"random {n}": [rng.gauss(0, 1) for _ in range(n)] for n in range(2, 40)},
    }
    df = make_df(
        spark, "k string, v double", [(key, v) for key in groups for v in groups[key]]
    )
    actual = summarize(df, ["k"], "v").collect()
    assert {row.k: row.median for row in actual} == {
        key: statistics.median(values) for key, values in groups.items()
    }
    assert_same_rows(
        [(row.k, row["count"], row.mean, row.max) for row in actual],
        [
            (key, len(values), statistics.fmean(values), max(values))
            for key, values in groups.items()
        ],
    )


def test_row_ids_distinguish_duplicates_and_ignore_partitioning(spark):
    df = make_df(
        spark, "a string, b string", [("x", None)] * 3 + [(None, "x"), (None, None)]
    )
    rows_with_ids = with_row_ids(df).collect()
    assert len({row.row_id for row in rows_with_ids}) == 5
    assert_same_rows([row[:2] for row in rows_with_ids], df.collect())
    assert_same_rows(with_row_ids(df.repartition(3)), rows_with_ids)


def test_large_duplicate_group_spans_partitions_and_is_sampled_uniformly(spark):
    df = with_row_ids(spark.range(950_001).select(F.lit("same").alias("a")))
    assert max(get_partition_sizes(df)) <= 400_000
    stats_df = df.select(
        F.count_distinct("row_id"), F.avg((uniform_draw(1) < 0.8).cast("int"))
    )
    assert stats_df.first() == (950_001, pytest.approx(0.8, abs=0.002))


@pytest.mark.parametrize("edges_per_task", [1, 10**6])
def test_stationary_shares_satisfy_balance_equations(spark, edges_per_task):
    nodes = ["a", "b", "dead end", "island"]
    damping = 0.3
    edges = [
        ("a", "a", 0.25),
        ("a", "b", 0.5),
        ("a", "dead end", 0.25),
        ("b", "a", 1.0),
    ]
    shares = stationary_shares(
        make_df(spark, "node string", zip(nodes)),
        make_df(spark, "source string, target string, probability double", edges),
        damping,
        edges_per_task=edges_per_task,
    )
    shares = dict(shares.collect())
    inflow = defaultdict(float)
    for source, target, probability in edges:
        inflow[target] += damping * probability * shares[source]
    teleport_share = (1 - sum(inflow.values())) / len(nodes)
    assert shares == pytest.approx(
        {node: inflow[node] + teleport_share for node in nodes}, abs=1e-11
    )
