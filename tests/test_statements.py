"""Test that every plan expressible in SQL returns exactly the result of its reference statement."""

import re

import pytest

from millrace.plans.listing import PLANS
from millrace.plans.statements import load_statement, list_statement_names
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb

PLANS_WITH_JOINS = [
    "category_audience_overlap",
    "category_transitions",
    "city_usage_analysis",
    "city_usage_day_series",
    "energy_readings_merge",
    "energy_weather_time_join",
    "local_hour_load_profile",
    "meter_usage_spikes",
    "reading_interpolated_temperature",
    "reading_latest_weather",
    "stream_energy_weather_join",
    "stream_usage_alerts",
    "usage_by_temperature_band",
    "weather_match_coverage",
]
PLANS_WITH_JOINS_WITHOUT_STATEMENT = [
    "like_prediction",
    "robust_usage_regression",
    "usage_regression_predictions",
    "usage_scatter_sample",
]


@pytest.mark.parametrize("name", list_statement_names())
def test_plan_matches_reference_sql(spark, data_dir, executed, name):
    assert (
        connect_duckdb(data_dir).sql(load_statement(name)).fetchall()
    ), "these tables must give a result"
    assert_matches_sql(PLANS[name](spark, data_dir), load_statement(name), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", "".join(executed())
    )


@pytest.mark.parametrize("name", PLANS_WITH_JOINS)
def test_plan_matches_reference_sql_without_broadcasts(
    spark, odd_dir, as_if_large, name
):
    assert_matches_sql(PLANS[name](spark, odd_dir), load_statement(name), odd_dir)


@pytest.mark.parametrize("name", PLANS_WITH_JOINS_WITHOUT_STATEMENT)
def test_models_and_samples_do_not_depend_on_broadcasts(spark, odd_dir, request, name):
    expected = PLANS[name](spark, odd_dir).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(PLANS[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in list_statement_names():
        assert_matches_sql(result_df, load_statement(name), empty_dir)
    else:
        assert all(not value for row in result_df.collect() for value in row)
