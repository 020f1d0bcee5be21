"""Tests comparing plans that use ridge regression with the closed-form solution in NumPy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hazecast.plans import SNAPSHOT_TIME, training
from hazecast.plans.common_sql import CURRENT_ROWS, LATEST_ROWS, LISTED_CITIES
from hazecast.plans.training_data_sql import TRAINING_MATRIX
from hazecast.plans.training_sql import COLD_START_MATRIX, COLD_START_ROWS
from hazecast.schemas import FEATURES, FALLBACK_FEATURES
from tests.support import (
    to_sorted_pandas,
    closed_form_ridge,
    run_reference_sql,
    records,
    rmse,
    table,
)

FEATURE_COLUMNS = list(FEATURES)


def get_feature_columns(group: pd.DataFrame) -> list[str]:
    return (
        FEATURE_COLUMNS
        if group.label_source.iloc[0] == "target"
        else list(FALLBACK_FEATURES)
    )


def reference_predictions(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    weights, intercept = closed_form_ridge(
        train[get_feature_columns(train)], train.label
    )
    return (
        rows[get_feature_columns(train)].astype(float).fillna(0).to_numpy() @ weights
        + intercept
    )


@pytest.fixture(scope="module")
def matrix(toy_dir) -> pd.DataFrame:
    return to_sorted_pandas(run_reference_sql(TRAINING_MATRIX, toy_dir))


@pytest.fixture(scope="module")
def pooled(matrix) -> pd.DataFrame:
    return matrix[matrix.label_source == "target"].reset_index(drop=True)


def test_per_city_ridge_weights_match_closed_form(spark, toy_dir, matrix):
    expected = {}
    for (city, horizon), group in matrix.groupby(["city", "horizon"]):
        weights, intercept = closed_form_ridge(
            group[get_feature_columns(group)], group.label
        )
        for term, weight in zip(
            [*get_feature_columns(group), "intercept"], [*weights, intercept]
        ):
            expected[city, horizon, term, len(group)] = weight
    terms = records(training.train_ridge_per_city(spark, toy_dir))
    actual = {
        (row["city"], row["horizon"], row["term"], row["n_rows"]): row["weight"]
        for row in terms
    }
    assert actual == pytest.approx(expected, abs=1e-7)
    assert {row["weight"] for row in terms if row["term"] == "precipitation"} == {0}


def test_pooled_model_is_fitted_on_train_split_only(spark, toy_dir, pooled):
    result = to_sorted_pandas(training.train_ridge(spark, toy_dir))
    pd.testing.assert_frame_equal(
        result[["city", "horizon", "ts", "label"]],
        pooled[["city", "horizon", "ts", "label"]],
    )
    for _, group in pooled.assign(
        split=result.split, prediction=result.prediction
    ).groupby("horizon"):
        assert list(group.prediction) == pytest.approx(
            reference_predictions(group[group.split == "train"], group)
        )


def test_reloaded_model_predictions_match_fitted_model(spark, toy_dir, pooled):
    result = to_sorted_pandas(training.model_round_trip(spark, toy_dir))
    latest = to_sorted_pandas(run_reference_sql(LATEST_ROWS, toy_dir))
    assert result.fitted_prediction.equals(result.loaded_prediction)
    assert set(result.feature_names) == {",".join(FEATURES)}
    for horizon, train in pooled.groupby("horizon"):
        assert list(
            result[result.horizon == horizon].loaded_prediction
        ) == pytest.approx(reference_predictions(train, latest))


def test_cross_validation_refits_on_expanding_window(spark, toy_dir, pooled):
    expected = []
    for horizon, group in pooled.groupby("horizon"):
        for fold, cutoff in enumerate(training.WEEKLY_CUTOFFS, start=1):
            train = group[group.ts <= cutoff - timedelta(hours=96)]
            test = group[(group.ts >= cutoff) & (group.ts < cutoff + timedelta(days=7))]
            if len(train) >= 10 and len(test):
                errors = reference_predictions(train, test) - test.label
                r2 = np.clip(1 - (errors**2).mean() / test.label.var(ddof=0), -1, 1)
                metrics = (
                    rmse(errors, 0),
                    errors.abs().mean(),
                    r2,
                    rmse(test.label, train.label.mean()),
                )
                expected.append((horizon, fold, len(train), len(test), *metrics))
    assert 0 < len(expected) < 15
    assert to_sorted_pandas(
        training.temporal_cross_validation(spark, toy_dir)
    ).to_numpy() == pytest.approx(np.array(expected))


def test_recursive_forecast_uses_previous_prediction_as_input(
    spark, toy_dir, either_route
):
    def build_features(previous_aqi: float, ts: pd.Timestamp) -> list[float]:
        return [
            previous_aqi,
            np.sin(2 * np.pi * ts.hour / 24),
            np.cos(2 * np.pi * ts.hour / 24),
        ]

    one_hour, expected = timedelta(hours=1), {}
    history = to_sorted_pandas(run_reference_sql(CURRENT_ROWS, toy_dir)).dropna(
        subset="us_aqi"
    )
    for city, group in history[history.ts <= SNAPSHOT_TIME].groupby("city"):
        aqi = dict(zip(group.ts, group.us_aqi))
        train_times = [ts for ts in aqi if ts - one_hour in aqi]
        if len(train_times) >= 20:
            weights, intercept = closed_form_ridge(
                [build_features(aqi[ts - one_hour], ts) for ts in train_times],
                [aqi[ts] for ts in train_times],
            )
            value = aqi[max(aqi)]
            for step in range(1, 73):
                ts = max(aqi) + step * one_hour
                value = expected[city, step, ts] = np.clip(
                    weights @ build_features(value, ts) + intercept, 0, 500
                )

    rows = records(training.recursive_hourly_forecast(spark, toy_dir))
    assert len(expected) >= 3 * 72
    assert {
        (row["city"], row["step"], row["ts"]): row["aqi_predicted"] for row in rows
    } == pytest.approx(expected)


def test_cold_start_forecast_uses_only_payloads(spark, toy_dir):
    def calibrate(value: float, city: pd.Series) -> float:
        if not (city.calibrate and city.r > 0 and value > 1.5 * city.r):
            return value
        return min(
            500,
            value * np.sqrt(city.r / value) + city.r * (1 - np.sqrt(city.r / value)),
        )

    matrix, history, cities = (
        to_sorted_pandas(run_reference_sql(sql, toy_dir))
        for sql in (COLD_START_MATRIX, COLD_START_ROWS, LISTED_CITIES)
    )
    latest = history.groupby("city").tail(1).merge(cities)
    result = records(training.cold_start_forecast(spark, toy_dir), "city", "horizon")
    assert [(row["city"], row["horizon"]) for row in result] == [
        (city, day) for city in latest.city for day in (1, 2, 3)
    ]
    for row in result:
        city_latest = latest[latest.city == row["city"]]
        train = matrix[
            (matrix.city == row["city"]) & (matrix.horizon == row["horizon"])
        ]
        (raw,), city = reference_predictions(train, city_latest), city_latest.iloc[0]
        assert (row["ts"], row["n_train"], row["label_source"]) == (
            city.ts,
            len(train),
            train.label_source.iloc[0],
        )
        assert row["raw_aqi"] == pytest.approx(raw)
        assert row["forecast_aqi"] == pytest.approx(
            0.7 * calibrate(city.us_aqi, city) + 0.3 * calibrate(raw, city)
        )
