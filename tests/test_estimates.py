"""Tests that sketches and samples stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.analytics import audience, usage
from millrace.analytics.scatter import sample_scatter_points
from millrace.functions.clock import DAY
from millrace.operators.identity import with_row_ids
from millrace.plans.defaults import USAGE_CITY
from millrace.plans.energy import approx_usage_quantiles
from millrace.plans.energy_weather import usage_scatter_sample
from millrace.plans.statements import expand_shared_queries
from millrace.plans.viewing import approx_category_reach
from millrace.plans.weather import weather_preview
from tests.building import T0, make_poll, make_reading, table
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb

EXACT_REACH_SQL = """
    WITH viewers AS (
        SELECT category, DATE '1970-01-01' + floor(view_time / 86400)::INTEGER AS view_day,
               user_key, count(*) AS views
        FROM $view_rows
        WHERE user_key IS NOT NULL AND category <> '' AND view_time IS NOT NULL GROUP BY ALL
    )
    SELECT category, view_day, sum(views)::BIGINT AS view_count, count(*) AS daily_viewers,
           (SELECT count(DISTINCT user_key) FROM viewers AS week
            WHERE week.category = today.category
              AND today.view_day - week.view_day BETWEEN 0 AND 6) AS weekly_viewers
    FROM viewers AS today GROUP BY category, view_day
"""
BANDED_PAIRS_SQL = """
    SELECT floor(temp_f / 5)::BIGINT * 5 AS band_low,
           count(*) OVER (PARTITION BY band_low) AS band_pairs, *
    FROM $city_pairs
"""


def test_reach_is_exact_at_low_cardinality(spark, data_dir):
    assert_matches_sql(
        approx_category_reach(spark, data_dir),
        expand_shared_queries(EXACT_REACH_SQL),
        data_dir,
    )


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    views_df = spark.range(120_000).selectExpr(
        "string(id % 40000 + id DIV 40000 * 20000) AS user_key",
        f"string({T0} + id DIV 40000 * {4 * DAY}) AS event_time",
        "'a' AS category",
    )
    reach = (
        audience.estimate_category_reach(views_df)
        .drop("view_count")
        .orderBy("view_day")
        .collect()
    )
    assert [row.daily_viewers for row in reach] == pytest.approx([40_000] * 3, rel=0.04)
    assert [row.weekly_viewers for row in reach] == pytest.approx(
        [40e3, 60e3, 60e3], rel=0.04
    )
    duplicated_df = views_df.union(views_df.sample(0.5, seed=1)).repartition(5)
    assert_same_rows(
        audience.estimate_category_reach(duplicated_df).drop("view_count"), reach
    )


def test_finds_heavy_hitters_among_infrequent_keys(spark):
    hot_key = F.expr(
        "CASE WHEN id % 200 = 0 THEN '' WHEN id % 200 = 1 AND id > 1 THEN 'nearly' END"
    )
    msg_key = F.coalesce(hot_key, F.col("id").cast("string")).cast("binary")
    messages_df = spark.range(100_000).select(msg_key.alias("msg_key"))
    assert_same_rows(audience.find_heavy_hitters(messages_df), [("", 500, 100_000)])


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    usage_relation = connect_duckdb(data_dir).sql("""
        SELECT meter_location, list(usage_kwh ORDER BY usage_kwh)
        FROM energy_readings WHERE usage_kwh IS NOT NULL GROUP BY ALL
    """)
    usages_by_location = dict(usage_relation.fetchall())
    actual = approx_usage_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(loc, len(usages)) for loc, usages in usages_by_location.items()],
    )
    for location, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = (
                np.flatnonzero(np.array(usages_by_location[location]) == estimate) + 1
            )
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_quantiles_for_location_spanning_many_partitions(spark):
    readings_df = spark.range(500_000, numPartitions=40).selectExpr(
        "'a' AS meter_location", "double(id * 7919 % 500000) AS usage_kwh"
    )
    assert usage.estimate_usage_quantiles(readings_df).first()[2:] == pytest.approx(
        (250e3, 450e3, 495e3), abs=500
    )


def test_scatter_sample_has_expected_size_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    pairs = (
        connect_duckdb(data_dir).sql(expand_shared_queries(BANDED_PAIRS_SQL)).fetchall()
    )
    sample = usage_scatter_sample(spark, data_dir).collect()
    assert not Counter(map(tuple, sample)) - Counter(pairs)
    assert Counter(row.band_low for row in sample) == {
        p[0]: min(p[1], 200) for p in pairs
    }
    for band in {row.band_low for row in sample}:
        population, sampled = (
            np.sort([r[-1] for r in rows if r[0] == band]) for rows in (pairs, sample)
        )
        ecdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (population, sampled)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.15
    assert_same_rows(usage_scatter_sample(spark, data_dir), sample)


def test_scatter_sample_selects_pairs_uniformly(spark):
    # Each of the 400 bands has timestamps with 1 x 1, 4 x 1 and 3 x 3 pairs; sample 5 per band.
    join_sizes = [(1, 1), (4, 1), (3, 3)]
    band_count = 400
    readings = [
        make_reading(t, float(n))
        for t, (count, _) in enumerate(join_sizes)
        for n in range(count)
    ]
    polls = [
        make_poll(t, 5.0 * band + n)
        for band in range(band_count)
        for t, (_, count) in enumerate(join_sizes)
        for n in range(count)
    ]
    input_dfs = table(spark, "energy_readings", readings), table(
        spark, "weather_readings", polls
    )
    sample = sample_scatter_points(
        *map(with_row_ids, input_dfs), USAGE_CITY, per_band=5
    ).collect()
    assert len(set(sample)) == len(sample) == 5 * band_count
    pair_counts = Counter(
        (row.read_time, row.usage_kwh, row.temp_f % 5) for row in sample
    )
    assert list(pair_counts.values()) == pytest.approx(
        [5 * band_count / 14] * 14, rel=0.25
    )


def test_preview_returns_ten_unmodified_rows(spark, data_dir):
    preview_counts = Counter(map(tuple, weather_preview(spark, data_dir).collect()))
    assert preview_counts.total() == 10
    assert not preview_counts - Counter(
        connect_duckdb(data_dir).sql("FROM weather_readings").fetchall()
    )
