"""Tests for meter and weather poll time series at day, window and bin boundaries."""

import math
import re

import numpy as np

from millrace.analytics import meters, weather
from millrace.functions.clock import DAY, HOUR
from millrace.sources.workspace import materialize
from tests.building import T0, get_physical_plan, make_poll, make_reading, table
from tests.comparing import assert_same_rows

SMALL_METER_IDS = ["", " 1", *map(str, range(100))]
INCOMPLETE_READINGS = [
    make_reading(T0, 1.0, None),
    make_reading(None, 1.0),
    make_reading(T0, None),
]


def create_skewed_readings(spark, series, hot_copies=0):
    """Create readings with ``series`` once per small meter and ``hot_copies`` times for ``hot``."""
    meter_keys = [*SMALL_METER_IDS, *["hot"] * hot_copies]
    rows = [
        make_reading(timestamp, usage, key)
        for key in meter_keys
        for timestamp, usage in series
    ]
    return materialize(table(spark, "energy_readings", [*rows, *INCOMPLETE_READINGS]))


def get_shuffle_keys(df):
    """Execute the DataFrame and return the hash partitioning keys of each shuffle in its final plan."""
    df.collect()
    plan = re.sub(
        r"#\d+L?", "", get_physical_plan(df).partition("== Initial Plan ==")[0]
    )
    return re.findall(r"- Exchange hashpartitioning\((.*), \d+\), ", plan)


def test_finds_stuck_runs_within_and_across_days(spark):
    usages_by_day = [
        [1, 2, 2],
        [2],
        [],
        [2, 2, 3, 3, 3, 3, 3, 2],
        [4, 4, 4, 9, 4, 4],
        [4, 4],
        [0] * 5,
    ]
    rows = [
        make_reading(day * DAY + hour * HOUR, float(usage))
        for day, usages in enumerate(usages_by_day)
        for hour, usage in enumerate(usages)
    ]
    lower_usage_duplicate = make_reading(DAY, 1.5)
    assert_same_rows(
        meters.find_stuck_runs(
            table(spark, "energy_readings", [*rows, *rows, lower_usage_duplicate])
        ),
        [
            ("7", HOUR, 3 * DAY + HOUR, 5, 2.0),
            ("7", 3 * DAY + 2 * HOUR, 3 * DAY + 6 * HOUR, 5, 3.0),
            ("7", 6 * DAY, 6 * DAY + 4 * HOUR, 5, 0.0),
        ],
    )


def test_running_totals_for_small_and_hot_meters(spark):
    december_start = T0 + 25 * DAY
    series = [
        (T0, 2.0),
        (T0, -0.5),
        (T0, 2.0),
        (T0 + 1, 2.0),
        (T0 + DAY, 0.0),
        (T0 + DAY, -0.0),
    ]
    series += [(december_start, 8.0), (december_start - 1, 4.0), (-1, 1.0), (0, 1.0)]
    expected = [(-1, 1.0, 1.0), (0, 1.0, 1.0), (T0, 1.5, 1.5), (T0 + 1, 2.0, 3.5)]
    expected += [
        (T0 + DAY, 0.0, 3.5),
        (december_start - 1, 4.0, 7.5),
        (december_start, 8.0, 8.0),
    ]
    assert_same_rows(
        meters.month_to_date(create_skewed_readings(spark, series, hot_copies=500)),
        [(key, *row) for key in (*SMALL_METER_IDS, "hot") for row in expected],
    )
    assert meters.month_to_date(create_skewed_readings(spark, [])).isEmpty()


def test_non_finite_usage_does_not_affect_earlier_totals(spark):
    series = [(T0, 1.0), (T0 + 1, math.inf), (T0 + 2, math.nan), (T0 + DAY, 1.0)]
    actual = meters.month_to_date(
        create_skewed_readings(spark, series * 2, hot_copies=500)
    ).collect()
    assert len(actual) == len(series) * (len(SMALL_METER_IDS) + 1)
    totals = {(row.read_time - T0, str(row.month_to_date)) for row in actual}
    assert totals == {(0, "1.0"), (1, "inf"), (2, "nan"), (DAY, "nan")}


def test_running_totals_use_single_shuffle_unless_skewed(spark):
    series = [(T0, 1.0), (T0 + DAY, 2.0)]
    assert get_shuffle_keys(
        meters.month_to_date(create_skewed_readings(spark, series))
    ) == ["meter_key"]
    skewed_totals_df = meters.month_to_date(
        create_skewed_readings(spark, series, hot_copies=500)
    )
    assert {"meter_key, read_time", "meter_key, month, _block"} <= set(
        get_shuffle_keys(skewed_totals_df)
    )


def test_spike_baseline_uses_exact_24_hour_lookback(spark):
    start = T0 + 500
    rows = [make_reading(start - 1, 100.0), *[make_reading(start, 1.0)] * 10]
    rows += [make_reading(start + DAY, usage) for usage in (3.0, 3.5, 3.5)]
    rows += [make_reading(start + DAY + 1, 50.0)]
    spikes_df = meters.detect_spikes(table(spark, "energy_readings", rows))
    assert_same_rows(spikes_df, [("7", start + DAY, 3.5, 10, 1.0)] * 2)


def test_detects_spikes_for_small_and_hot_meters(spark):
    start = -500
    series = [(start - 1, 0.0), *[(start, 3.0), (start, -1.0)] * 5]
    series += [(start + DAY, usage) for usage in (3.5, 3.0, 3.5)]
    series += [(start + DAY + 1, 0.0), (start + 3 * DAY, 50.0)]
    expected_small = [(key, start + DAY, 3.5, 10, 1.0) for key in SMALL_METER_IDS] * 2
    expected_hot = [("hot", start + DAY, 3.5, 1000, 1.0)] * 200
    assert_same_rows(
        meters.detect_spikes(create_skewed_readings(spark, series, hot_copies=100)),
        [*expected_small, *expected_hot],
    )
    assert meters.detect_spikes(create_skewed_readings(spark, [])).isEmpty()


def test_spike_detection_shuffles_by_timestamp_and_day_only_when_skewed(
    spark, executed
):
    def get_secondary_shuffle_keys(hot_copies):
        meters.detect_spikes(
            create_skewed_readings(spark, [(T0, 1.0), (T0 + DAY, 2.0)], hot_copies)
        )
        return set(
            re.findall(r"hashpartitioning\(meter_key#\d+, (\w+)#", "".join(executed()))
        )

    assert get_secondary_shuffle_keys(hot_copies=0) == set()
    assert get_secondary_shuffle_keys(hot_copies=500) == {"read_time", "day"}


def test_no_spike_when_baseline_is_zero(spark):
    out_of_window_rows = [make_reading(T0 + n, 0.1 * n + 1e-3) for n in range(9)]
    zero_usage_rows = [make_reading(T0 + HOUR + n, 0.0) for n in range(10)]
    rows = [*out_of_window_rows, *zero_usage_rows, make_reading(T0 + DAY + 100, 1.0)]
    assert meters.detect_spikes(table(spark, "energy_readings", rows)).isEmpty()


def test_histogram_matches_numpy_at_bin_edges(spark):
    for usages in ([round(0.003 * n - 0.1, 3) for n in range(101)], [0.0] * 3, [0.7]):
        readings_df = table(
            spark, "energy_readings", [make_reading(T0, usage) for usage in usages]
        )
        counts, edges = (array.tolist() for array in np.histogram(usages, 100))
        expected = zip(range(1, 101), edges, edges[1:], counts)
        assert_same_rows(meters.compute_usage_histogram(readings_df, "7"), expected)


def test_days_without_valid_polls_have_zero_coverage(spark):
    polls = [
        make_poll(T0, 50.0),
        make_poll(T0 + 2 * DAY, None),
        make_poll(T0 + 3 * DAY, 50.0, city_key="other"),
    ]
    coverage_df = weather.compute_poll_coverage(
        table(spark, "weather_readings", polls), interval=DAY // 2
    )
    assert_same_rows(
        coverage_df.selectExpr(
            "city_key = 'other'", "day(weather_day)", "poll_count", "coverage"
        ),
        [(False, 6, 1, 0.5), (False, 7, 0, 0.0), (False, 8, 1, 0.0), (False, 9, 0, 0.0)]
        + [(True, 9, 1, 0.5)],
    )
