"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from millrace.plans.listing import PLANS
from tests.building import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "name, expected",
    [
        ("weather_epochs", "ReadSchema: struct<localtime_epoch:bigint>"),
        (
            "topic_offset_gaps",
            "ReadSchema: struct<msg_partition:bigint,msg_offset:bigint>",
        ),
        ("meter_usage_histogram", "EqualTo(meter_key,48207316)"),
        ("city_usage_analysis", "EqualTo(city_key,Veltara Korvesh)"),
        ("earliest_energy_readings", "TakeOrderedAndProject(limit=500"),
        ("earliest_rows_city_join", "LessThanOrEqual(localtime_epoch,"),
        ("top_meters_per_location", "row_number(), 10, Partial"),
        ("usage_scatter_sample", "row_number(), 200, Partial"),
    ],
)
def test_projections_filters_and_limits_are_pushed_down(
    spark, sample_dir, executed, name, expected
):
    final_plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert expected in "".join([*executed(), final_plan])


def test_small_city_join_broadcasts_without_shuffling_readings(spark, sample_dir):
    plan = get_physical_plan(PLANS["usage_regression_predictions"](spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_weather_table_uses_salted_join(spark, sample_dir, as_if_large):
    plan = get_physical_plan(PLANS["energy_weather_time_join"](spark, sample_dir))
    (join_node,) = (line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_left_slice" in join_node and "_right_slice" in join_node


@pytest.mark.parametrize(
    "name, tables",
    [
        ("city_usage_analysis", ["energy_readings", "weather_readings"]),
        ("city_usage_day_series", ["energy_readings", "weather_readings"]),
        ("usage_by_location", ["energy_readings"]),
        ("viewer_top_categories", ["watch_events"]),
    ],
)
def test_each_table_is_scanned_once(
    spark, sample_dir, configure, executed, name, tables
):
    configure({"spark.sql.adaptive.enabled": False})
    PLANS[name](spark, sample_dir).collect()
    assert (
        sorted(re.findall(r"Location: .*/(\w+)\.parquet\]", "".join(executed())))
        == tables
    )


def test_weather_landing_does_not_shuffle(spark, sample_dir, executed):
    PLANS["weather_stream_landing"](spark, sample_dir)
    plans = "".join(executed())
    assert "from_json" in plans and "Exchange" not in plans
