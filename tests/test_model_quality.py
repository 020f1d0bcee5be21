"""Model quality tests on a generated snapshot with no deliberately injected signal."""

import numpy as np
import pytest

from hazecast.plans import forecasts, training, training_data
from hazecast.plans.common_sql import CURRENT_ROWS
from hazecast.schemas import FEATURES
from tests.support import (
    to_sorted_pandas,
    closed_form_ridge,
    run_reference_sql,
    rmse,
    get_snapshot_path,
)


@pytest.mark.parametrize(
    "plan",
    [
        training.train_random_forest,
        training.train_boosted_trees,
        training.train_recurrent_network,
    ],
)
def test_pooled_models_halve_mean_baseline_rmse(spark, plan):
    result = to_sorted_pandas(plan(spark, get_snapshot_path("sf0.01")))
    assert result.horizon.nunique() == 3
    for _, group in result.groupby("horizon"):
        train = group[group.split == "train"]
        test = group[group.split == "test"]
        assert rmse(test.label, test.prediction) <= 0.5 * rmse(
            test.label, train.label.mean()
        )
        if plan is training.train_random_forest:
            assert group.prediction.between(train.label.min(), train.label.max()).all()


def test_most_per_city_forests_beat_mean_baseline(spark):
    report = to_sorted_pandas(
        training.train_best_per_city(spark, get_snapshot_path("sf0.01"))
    )
    forests = report.query("candidate == 'RandomForest' and n_rows >= 200")
    assert len(forests) > 50 and (forests.rmse < forests.baseline_rmse).mean() >= 0.8


def test_three_pollutants_dominate_feature_importance(spark):
    result = to_sorted_pandas(
        training.feature_importance(spark, get_snapshot_path("sf0.01"))
    )
    pollutants = result[result.feature.isin(["pm2_5", "pm10", "nitrogen_dioxide"])]
    assert (
        list(pollutants.groupby("horizon").forest_importance.sum() > 0.5) == [True] * 3
    )


def test_tuning_matches_closed_form_ridge_and_reduces_forest_train_rmse(spark):
    report = to_sorted_pandas(training.tune_models(spark, get_snapshot_path("sf0.01")))
    for horizon, group in to_sorted_pandas(
        training_data.time_ordered_split(spark, get_snapshot_path("sf0.01"))
    ).groupby("horizon"):
        train, test, trials = (
            group[group.split == "train"],
            group[group.split == "test"],
            report[report.horizon == horizon],
        )
        assert len(trials) == 7 and set(zip(trials.n_train, trials.n_test)) == {
            (len(train), len(test))
        }
        assert list(trials.rmse[trials.selected]) == [trials.rmse.min()]
        assert trials.baseline_rmse.max() == pytest.approx(
            rmse(test.label, train.label.mean())
        )
        forests = trials[trials.candidate == "RandomForest"]
        assert (forests.rmse < forests.baseline_rmse).all() and (
            np.diff(forests.train_rmse) < 0
        ).all()
        for ridge in trials[trials.candidate == "Ridge"].itertuples():
            # Dividing the features by sqrt(penalty) gives an equivalent ridge problem with a penalty of 1.
            x_train, x_test = (
                split[list(FEATURES)] / ridge.setting**0.5 for split in (train, test)
            )
            weights, intercept = closed_form_ridge(x_train, train.label)
            assert ridge.train_rmse == pytest.approx(
                rmse(train.label, x_train @ weights + intercept)
            )
            assert ridge.rmse == pytest.approx(
                rmse(test.label, x_test @ weights + intercept)
            )


def test_newly_selected_models_score_all_forecast_hours_and_correlate_with_aqi(spark):
    predictions = to_sorted_pandas(
        training.train_and_serve(spark, get_snapshot_path("sf0.01"))
    )
    keys = ["city", "ts", "horizon"]
    assert predictions[keys].equals(
        to_sorted_pandas(
            forecasts.forecast_inputs(spark, get_snapshot_path("sf0.01")).select(*keys)
        )
    )
    assert predictions.model_id.isna().all() and predictions.model_horizon.equals(
        predictions.horizon
    )
    assert np.isfinite(predictions[["raw_aqi", "aqi_predicted", "rmse"]]).all(axis=None)
    feature_rows = to_sorted_pandas(
        run_reference_sql(CURRENT_ROWS, get_snapshot_path("sf0.01"))
    ).dropna(subset=["us_aqi", *FEATURES])
    for _, group in predictions.merge(feature_rows, on=["city", "ts"]).groupby(
        "horizon"
    ):
        assert (
            group.candidate.nunique() == 1 and group.raw_aqi.corr(group.us_aqi) >= 0.8
        )
