"""Test the usage models against NumPy and MLlib reference results and on held-out days."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from millrace.functions.clock import DAY, HOUR, day_start_epoch
from millrace.models import weather_response
from millrace.models.forecast import forecast_hourly_usage
from millrace.models.load_shapes import cluster_meters
from millrace.models.robust_line import fit_robust_line
from millrace.models.usage_line import UsageLine
from millrace.plans import usage_models
from millrace.plans.defaults import FIRST_TEST_DAY, USAGE_CITY
from millrace.plans.energy import meter_load_clusters
from millrace.plans.inputs import load_readings_and_polls
from millrace.plans.statements import expand_shared_queries, load_statement
from tests.building import T0, make_poll, make_reading, table, write_tables
from tests.comparing import assert_same_rows, connect_duckdb

TRAIN_TEST_CUTOFF = day_start_epoch(FIRST_TEST_DAY)

READINGS_WITH_WEATHER_SQL = """
    SELECT meter_location, hour_start, usage_kwh, temp_f, humidity, wind_kph
    FROM $reading_hours JOIN (
        SELECT city_name AS meter_location, hour_start, avg(temp_f) AS temp_f,
               avg(humidity) AS humidity, avg(wind_kph) AS wind_kph
        FROM $poll_hours GROUP BY ALL
    ) USING (meter_location, hour_start)
    WHERE usage_kwh IS NOT NULL AND temp_f IS NOT NULL
"""


def create_energy_and_weather_tables(spark, readings, polls):
    return table(spark, "energy_readings", readings), table(
        spark, "weather_readings", polls
    )


def test_train_test_regression_matches_mllib(spark, data_dir):
    predictions = usage_models.usage_regression_predictions(spark, data_dir)
    pairs = connect_duckdb(data_dir).sql(load_statement("shared/city_pairs")).fetchall()
    assert_same_rows(predictions.drop("is_train", "prediction"), pairs)

    renamed_df = predictions.withColumnRenamed("prediction", "ours")
    features_df = VectorAssembler(inputCols=["temp_f"], outputCol="features").transform(
        renamed_df
    )
    model = LinearRegression().fit(features_df.where("is_train"))
    scored_df = model.transform(features_df)
    assert scored_df.where("abs(prediction - ours) > 1e-9").isEmpty()

    train_count = model.summary.numInstances
    assert abs(train_count - 0.7 * len(pairs)) < 4 * np.sqrt(0.21 * len(pairs))
    test_df = scored_df.where("NOT is_train")
    assert usage_models.usage_regression_job(
        spark, data_dir
    ).first().asDict() == pytest.approx(
        {
            "pair_count": len(pairs),
            "train_count": train_count,
            "test_count": len(pairs) - train_count,
            "slope": model.coefficients[0],
            "intercept": model.intercept,
            "train_r2": model.summary.r2,
            "test_r2": RegressionEvaluator(metricName="r2").evaluate(test_df),
            "test_mse": RegressionEvaluator(metricName="mse").evaluate(test_df),
        }
    )


def test_identical_pairs_are_split_but_regression_is_undefined(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        energy_readings=[make_reading(T0, 0.1)] * 400,
        weather_readings=[make_poll(T0, 70.1)] * 5,
    )
    pair_count, train_count, test_count, *fit_stats = usage_models.usage_regression_job(
        spark, input_dir
    ).first()
    assert (pair_count, train_count + test_count) == (
        2000,
        2000,
    ) and 1320 < train_count < 1480
    assert fit_stats == [None] * 5
    predictions = usage_models.usage_regression_predictions(spark, input_dir)
    assert predictions.select("prediction").dtypes == [("prediction", "double")]
    assert predictions.where("prediction IS NULL").count() == 2000
    assert UsageLine.fit(
        *load_readings_and_polls(spark, input_dir), USAGE_CITY
    ) == UsageLine(2000)
    assert usage_models.robust_usage_regression(spark, input_dir).first() == (
        2000,
        None,
        None,
        None,
    )


def test_constant_usage_gives_zero_slope_and_null_r2(spark, tmp_path):
    readings = [make_reading(T0 + n % 3, 0.1) for n in range(50)]
    polls = [make_poll(T0 + n % 3, 60.1 + n) for n in range(7)]
    model = UsageLine.fit(
        *create_energy_and_weather_tables(spark, readings, polls), USAGE_CITY
    )
    assert (model.slope, model.intercept, model.mse) == pytest.approx(
        (0, 0.1, 0)
    ) and model.r2 is None
    assert UsageLine.load(spark, str(tmp_path)) is None
    model.save(spark, str(tmp_path))
    assert UsageLine.load(spark, str(tmp_path)) == model


def assert_minimizes_huber_loss(fit, x, y):
    def huber_loss(slope, intercept):
        errors = np.abs(y - intercept - slope * x)
        return np.where(errors <= 0.03, errors**2 / 2, 0.03 * (errors - 0.015)).mean()

    coefficients = np.polyfit(x, y, 1)
    for _ in range(2000):
        errors = np.abs(y - np.polyval(coefficients, x))
        coefficients = np.polyfit(x, y, 1, w=np.sqrt(0.03 / np.maximum(errors, 0.03)))
    assert fit.pair_count == len(x)
    assert fit.mean_loss == pytest.approx(huber_loss(fit.slope, fit.intercept))
    assert fit.mean_loss <= huber_loss(*coefficients) * (1 + 1e-6) + 1e-25


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    pairs = connect_duckdb(data_dir).sql(load_statement("shared/city_pairs")).df()
    fit = usage_models.robust_usage_regression(spark, data_dir).first()
    assert_minimizes_huber_loss(
        fit, pairs.temp_f.to_numpy(), pairs.usage_kwh.to_numpy()
    )


@pytest.mark.parametrize("noise, spike", [(0.0, 0.0), (0.01, 1e6), (30.0, 0.0)])
def test_robust_regression_minimizes_huber_loss_across_noise_levels(
    spark, noise, spike
):
    rng = Random(5)
    x = np.array([rng.uniform(20, 100) for _ in range(60)])
    y = np.array([0.02 * t + rng.gauss(0, noise) + spike * (t > 95) for t in x])
    readings = [make_reading(n, usage) for n, usage in enumerate(y)]
    polls = [make_poll(n, temp_f) for n, temp_f in enumerate(x)]
    fit = fit_robust_line(
        *create_energy_and_weather_tables(spark, readings, polls), USAGE_CITY
    ).first()
    assert_minimizes_huber_loss(fit, x, y)


def test_weather_regression_matches_numpy(spark, data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql(expand_shared_queries(READINGS_WITH_WEATHER_SQL))
        .df()
        .dropna()
    )
    heating = (65 - rows.temp_f).clip(lower=0)
    cooling = (rows.temp_f - 65).clip(lower=0)
    x = np.column_stack(
        [np.ones(len(rows)), heating, cooling, rows.humidity, rows.wind_kph]
    )
    y = rows.usage_kwh.to_numpy()
    is_train = (rows.hour_start < TRAIN_TEST_CUTOFF).to_numpy()
    coefficients = np.linalg.lstsq(x[is_train], y[is_train])[0]
    mse = np.mean((y[~is_train] - x[~is_train] @ coefficients) ** 2)
    expected = (
        is_train.sum(),
        (~is_train).sum(),
        *coefficients,
        mse,
        1 - mse / y[~is_train].var(),
    )
    actual = tuple(usage_models.usage_weather_regression(spark, data_dir).first())
    assert actual == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("flaw", ["never hot", "wind follows humidity"])
def test_rank_deficient_weather_regression_returns_nulls(spark, flaw):
    rng = Random(6)
    times = range(TRAIN_TEST_CUTOFF - 30 * HOUR, TRAIN_TEST_CUTOFF + 4 * HOUR, HOUR)
    polls = []
    for time in times:
        humidity = rng.uniform(20, 90)
        temp_f = rng.uniform(
            30, 64 if flaw == "never hot" and time < TRAIN_TEST_CUTOFF else 90
        )
        wind = (
            0.1 * humidity + 3 if flaw == "wind follows humidity" else rng.uniform(0, 9)
        )
        polls.append(make_poll(time, temp_f, humidity=humidity, wind_kph=wind))
    tables = create_energy_and_weather_tables(
        spark, [make_reading(time, rng.random()) for time in times], polls
    )
    assert weather_response.fit_weather_regression(*tables, FIRST_TEST_DAY).first() == (
        (30, 4) + (None,) * 7
    )


def test_cross_validation_matches_numpy(spark, data_dir):
    rows = (
        connect_duckdb(data_dir)
        .sql(expand_shared_queries(READINGS_WITH_WEATHER_SQL))
        .df()
    )
    folds = rows.hour_start // DAY % 5
    errors = {degree: {} for degree in range(3)}
    for degree in errors:
        for fold, test in rows.groupby(folds):
            train = rows[folds != fold]
            polynomial = np.polynomial.Polynomial.fit(
                train.temp_f, train.usage_kwh, degree
            )
            mse = np.mean((test.usage_kwh - polynomial(test.temp_f.to_numpy())) ** 2)
            errors[degree][fold, len(train), len(test)] = float(mse)
    mean_mse = {
        degree: sum(by_fold.values()) / len(by_fold)
        for degree, by_fold in errors.items()
    }
    expected = [
        (
            degree,
            *fold,
            mse,
            mean_mse[degree],
            degree == min(mean_mse, key=mean_mse.get),
        )
        for degree in errors
        for fold, mse in errors[degree].items()
    ]
    assert_same_rows(
        usage_models.usage_model_cross_validation(spark, data_dir), expected
    )


def test_cross_validation_with_two_temperatures_breaks_tie_by_lowest_degree(spark):
    times = [day * DAY + hour * HOUR for day in (0, 1) for hour in (0, 1)]
    polls = [make_poll(time, 50.1 if time % DAY else 70.3) for time in times]
    tables = create_energy_and_weather_tables(
        spark, [make_reading(time, 0.1) for time in times * 3], polls
    )
    assert_same_rows(
        weather_response.cross_validate_degrees(*tables),
        [
            (degree, fold, 6, 6, error, error, degree == 0)
            for degree, error in enumerate([0.0, 0.0, None])
            for fold in (0, 1)
        ],
    )


def load_test_city_hours(data_dir):
    """Return hourly usage per city in the test period, with each city's training-period average."""
    return connect_duckdb(data_dir).sql(f"""
        WITH hours AS (
            SELECT meter_location, hour_start, temp_f, avg(usage_kwh) AS actual_usage
            FROM ({expand_shared_queries(READINGS_WITH_WEATHER_SQL)}) GROUP BY ALL
        )
        SELECT *, avg(actual_usage) FILTER (hour_start < {TRAIN_TEST_CUTOFF})
                  OVER (PARTITION BY meter_location) AS average
        FROM hours QUALIFY hour_start >= {TRAIN_TEST_CUTOFF} AND average IS NOT NULL
    """)


def test_forecast_covers_all_test_hours_without_target_leakage(spark, data_dir):
    forecast = usage_models.location_usage_forecast(spark, data_dir)
    expected = [row[:4] for row in load_test_city_hours(data_dir).fetchall()]
    assert_same_rows(forecast.drop("predicted_usage"), expected)
    assert np.isfinite(forecast.toPandas().predicted_usage).all()

    readings, polls = load_readings_and_polls(spark, data_dir)
    perturbed_df = readings.withColumn(
        "usage_kwh", F.expr(f"usage_kwh + if(read_time < {TRAIN_TEST_CUTOFF}, 0, 9)")
    )
    perturbed_forecast = forecast_hourly_usage(perturbed_df, polls, FIRST_TEST_DAY)
    assert_same_rows(
        perturbed_forecast.drop("actual_usage"), forecast.drop("actual_usage").collect()
    )


def test_forecast_outperforms_location_average_baseline(spark, sample_dir):
    test_hours = load_test_city_hours(sample_dir).df()
    forecast = usage_models.location_usage_forecast(spark, sample_dir).toPandas()
    mae = (forecast.predicted_usage - forecast.actual_usage).abs().mean()
    assert mae < 0.8 * (test_hours.average - test_hours.actual_usage).abs().mean()


def test_kmeans_clusters_converge_with_low_inertia(spark, sample_dir):
    actual = (
        meter_load_clusters(spark, sample_dir)
        .toPandas()
        .set_index("meter_key")
        .sort_index()
    )
    readings = (
        connect_duckdb(sample_dir)
        .sql("FROM energy_readings WHERE read_time IS NOT NULL")
        .df()
    )
    usage_by_block = readings.groupby(
        ["meter_key", readings.read_time % DAY // (4 * HOUR)]
    ).usage_kwh
    means = usage_by_block.mean().unstack().dropna()
    means = means[means.mean(axis=1) > 0]
    profiles = np.stack(actual.profile)
    assert list(actual.index) == list(means.index)
    np.testing.assert_allclose(profiles, means.div(means.mean(axis=1), axis=0))

    centroids = np.stack(actual.groupby("cluster_id").centre.first())
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert list(distances.argmin(axis=1)) == list(actual.cluster_id)
    for cluster, centroid in enumerate(centroids):
        np.testing.assert_allclose(
            profiles[actual.cluster_id == cluster].mean(0), centroid, atol=1e-4
        )
    assert (
        distances.min(axis=1).sum() < 0.3 * ((profiles - profiles.mean(0)) ** 2).sum()
    )


@pytest.mark.parametrize("shapes", [1, 4])
def test_up_to_k_distinct_load_profiles_get_separate_clusters(spark, shapes):
    peaks = {str(meter): meter if meter < shapes else 0 for meter in range(60)}
    rows = [
        make_reading(block * 4 * HOUR, 1 + 10.0**-peak * (block == peak), meter)
        for meter, peak in peaks.items()
        for block in range(6)
    ]
    rows += [make_reading(block * 4 * HOUR, -1.0, "negative") for block in range(6)]
    rows += [
        make_reading(0, 1.0, "one block"),
        make_reading(None, 1.0, "0"),
        make_reading(0, None, "0"),
        {},
    ]
    actual = cluster_meters(table(spark, "energy_readings", rows)).collect()
    assert sorted(row.meter_key for row in actual) == sorted(peaks)
    assert len({row.cluster_id for row in actual}) == shapes
    assert all(row.centre == pytest.approx(row.profile) for row in actual)
