"""Jobs with small outputs must handle hot timestamp keys whose join is too large to materialize."""

import pytest
from pyspark.sql import functions as F

from millrace.analytics.same_second import compute_join_coverage
from millrace.analytics.scatter import sample_scatter_points
from millrace.models.robust_line import fit_robust_line
from millrace.models.usage_line import Holdout, UsageLine

ROW_COUNT = 400_000
PAIR_COUNT = ROW_COUNT * ROW_COUNT // 2


@pytest.fixture
def crowded(spark):
    """Return readings and polls at two timestamps (40F, 60F), with usage = temp_f / 100 +/- 0.01."""
    base_df = spark.range(ROW_COUNT).selectExpr(
        "id AS row_id", "id % 2 AS t", "40D + t * 20 AS temp_f"
    )
    readings_df = base_df.selectExpr(
        "row_id",
        "string(row_id) AS meter_key",
        "t AS read_time",
        "temp_f / 100 + (row_id DIV 2 % 5 - 2) / 200 AS usage_kwh",
        "'town' AS meter_location",
    )
    polls_df = base_df.withColumnRenamed("t", "localtime_epoch").withColumns(
        {
            "row_id": F.col("row_id") + ROW_COUNT,
            "city_key": F.lit("town"),
            "city_name": F.lit("town"),
        }
    )
    return readings_df, polls_df


def test_linear_models_handle_hot_keys(crowded):
    for fit in (
        UsageLine.fit(*crowded, "town"),
        Holdout(*crowded, "town").report().first(),
        fit_robust_line(*crowded, "town").first(),
    ):
        assert fit.pair_count == PAIR_COUNT
        assert (fit.slope, fit.intercept) == pytest.approx((0.01, 0), abs=1e-6)


def test_train_test_split_handles_hot_keys(crowded):
    report = Holdout(*crowded, "town").report().first()
    assert report.train_count == pytest.approx(
        0.7 * PAIR_COUNT, abs=5 * (0.21 * PAIR_COUNT) ** 0.5
    )
    assert report.test_mse == pytest.approx(2 / 200**2, rel=1e-4)


def test_scatter_sample_handles_hot_keys(crowded):
    band_counts_df = (
        sample_scatter_points(*crowded, "town")
        .groupBy("band_low", "band_pairs")
        .count()
    )
    assert sorted(band_counts_df.collect()) == [
        (40, PAIR_COUNT // 2, 200),
        (60, PAIR_COUNT // 2, 200),
    ]


def test_join_coverage_handles_hot_keys(crowded):
    assert compute_join_coverage(*crowded).collect() == [
        ("town", ROW_COUNT, ROW_COUNT, ROW_COUNT, PAIR_COUNT)
    ]
