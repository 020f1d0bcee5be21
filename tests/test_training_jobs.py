"""End-to-end training tests: model selection, persistence, registration, serving and reruns."""

import json
import math
from functools import partial
from pathlib import Path

import pytest

from hazecast import schemas
from hazecast.jobs import run_results
from hazecast.models import candidates, serving
from hazecast.models.forests import Forest
from hazecast.operators.history import city_histories
from hazecast.operators.registry import production_entries, check_staleness
from hazecast.plans import SNAPSHOT_TIME, training
from hazecast.plans.forecasts_sql import FORECAST_THREE_DAY
from hazecast.plans.registry_sql import MODEL_STALENESS
from hazecast.plans.training_data_sql import TARGET_VARIANCE_CHECK
from hazecast.plans.training_sql import MASTER_REFRESH
from hazecast.sources.tables import Tables
from tests.support import (
    to_sorted_pandas,
    run_reference_sql,
    table,
    values,
)
from tests.toy_snapshot import STUCK

SMALL_FOREST = partial(candidates.fit_random_forest, forest=Forest(trees=4, depth=4))


def read_json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(folder).rglob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_daily_training_selects_model_with_lowest_test_rmse(spark, toy_dir):
    report = to_sorted_pandas(training.train_all_horizons(spark, toy_dir))
    label_stats = to_sorted_pandas(
        run_reference_sql(TARGET_VARIANCE_CHECK, toy_dir)
    ).query("label_source == 'target'")
    ridge = to_sorted_pandas(training.train_ridge(spark, toy_dir))
    for horizon, n_rows in label_stats.groupby("horizon").n_rows.sum().items():
        metrics = report[report.horizon == horizon].set_index("candidate")
        train, test = (
            ridge[(ridge.horizon == horizon) & (ridge.split == split)]
            for split in ("train", "test")
        )
        assert set(metrics.index) == {"Ridge", "RandomForest", "GBT"}
        assert set(zip(metrics.n_rows, metrics.n_test)) == {(n_rows, len(test))}
        assert list(metrics.index[metrics.selected]) == [metrics.rmse.idxmin()]
        assert metrics.mae["Ridge"] == pytest.approx(
            (test.prediction - test.label).abs().mean()
        )
        assert metrics.baseline_rmse.max() == pytest.approx(
            ((test.label - train.label.mean()) ** 2).mean() ** 0.5
        )
        assert (metrics.mae <= metrics.rmse).all() and (
            metrics.rmse <= 0.5 * metrics.baseline_rmse
        ).all()


def test_selects_best_model_per_city_and_horizon(spark, toy_dir):
    report = to_sorted_pandas(training.train_best_per_city(spark, toy_dir))
    label_stats = to_sorted_pandas(run_reference_sql(TARGET_VARIANCE_CHECK, toy_dir))
    forest, ridge = (
        report[report.candidate == name].reset_index()
        for name in ("RandomForest", "Ridge")
    )
    for metrics in (forest, ridge):
        assert metrics[["city", "horizon", "label_source", "n_rows"]].equals(
            label_stats[["city", "horizon", "label_source", "n_rows"]]
        )
        assert list(metrics.n_test) == [math.ceil(n / 5) for n in label_stats.n_rows]
    assert ridge.selected.equals(ridge.rmse <= forest.rmse) and forest.selected.equals(
        ~ridge.selected
    )
    assert (forest.rmse < 0.5 * forest.baseline_rmse)[forest.n_rows >= 200].all()
    assert ridge.selected[ridge.city == STUCK].all()


def test_model_version_collision_does_not_block_run_registration(spark, service):
    existing_entry = dict(
        model_id=1, city="A", horizon=1, promoted=True, model_version="run-7"
    )
    score = dict(
        run_id=7, city="A", horizon=1, candidate="Ridge", actual=1.0, predicted=2.0
    )
    service.adopt(registry=table(spark, schemas.MODEL_REGISTRY, [existing_entry]))
    run_results.register_run_winners(
        table(spark, schemas.HOLDOUT_SCORES, [score]), service.registry, SNAPSHOT_TIME
    )
    assert values(production_entries(service.registry.read()), "run_id") == [7]


def test_only_stale_cities_are_retrained_before_forecasting(spark, toy_dir):
    result = to_sorted_pandas(training.retrain_and_forecast(spark, toy_dir))
    baseline = to_sorted_pandas(run_reference_sql(FORECAST_THREE_DAY, toy_dir))
    stale = f"SELECT * FROM ({TARGET_VARIANCE_CHECK}) JOIN ({MODEL_STALENESS}) USING (city) WHERE training_due"
    stale = to_sorted_pandas(run_reference_sql(stale, toy_dir))
    retrained = result[result.retrained].reset_index()

    assert 0 < len(stale) and retrained[["city", "horizon"]].equals(
        stale[["city", "horizon"]]
    )
    assert retrained.forecast_aqi.notna().all()
    is_forest = retrained.candidate == "RandomForest"
    assert (
        is_forest.any()
        and retrained.raw_aqi.between(stale.min_label - 1e-4, stale.max_label + 1e-4)[
            is_forest
        ].all()
    )
    assert list(result.forecast_aqi[~result.retrained]) == pytest.approx(
        list(baseline.forecast_aqi[~result.retrained]), nan_ok=True
    )


def test_run_registration_is_idempotent_and_preserves_run_order(
    spark, toy_dir, service
):
    scores_df = Tables(spark, toy_dir).holdout_scores
    for run_filter in ("run_id < 7", "true", "true"):
        run_results.register_run_winners(
            scores_df.where(run_filter), service.registry, SNAPSHOT_TIME
        )
    run_ids = values(service.registry.read(), "run_id", "model_id")
    assert len(run_ids) > 7 and run_ids == sorted(set(run_ids))
