"""Tests for the runtime and memory optimizations used to train pooled models on large datasets."""

import time
from functools import partial

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, spark_partition_id, udf

from hazecast.concurrency import run_concurrently
from hazecast.models import candidates
from hazecast.models.forests import Forest
from hazecast.operators.training_data import SHARDS_SETTING
from tests.support import to_sorted_pandas, assert_same_rows, records


@pytest.fixture
def many_rows(spark, monkeypatch):
    """Yield rows whose label equals feature `a`, forcing the large-dataset code path with four shards."""
    monkeypatch.setattr(candidates, "MANY_ROWS", 100)
    spark.conf.set(SHARDS_SETTING, 4)
    columns = (
        "'A' AS city",
        "timestamp_seconds(id) AS ts",
        "double(id % 20) AS a",
        "double(id % 7) AS b",
    )
    yield spark.range(800).selectExpr(*columns, "double(id % 20) AS label")
    spark.conf.unset(SHARDS_SETTING)


@pytest.fixture
def fitted_rows(monkeypatch):
    captured_dfs, original_fit = [], Pipeline.fit
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda pipeline, df: captured_dfs.append(df) or original_fit(pipeline, df),
    )
    return captured_dfs


@pytest.mark.parametrize("label", ["a", "7D"])
def test_large_forest_trains_on_all_rows_in_balanced_shards_with_similar_labels(
    many_rows, fitted_rows, label
):
    df = many_rows.withColumn("label", expr(label))
    candidates.fit_random_forest(df, "ab", Forest(2, 2))
    assert_same_rows(fitted_rows[0], df.select("label", "a", "b"))
    shards = (
        to_sorted_pandas(fitted_rows[0].withColumn("shard", spark_partition_id()))
        .groupby("shard")
        .label
    )
    assert list(shards.size()) == [200] * 4 and (shards.max() - shards.min()).max() <= 5


def test_large_forest_is_independent_of_input_partitioning(many_rows):
    input_dfs = many_rows, many_rows.repartition(3).sortWithinPartitions("b")
    models = (candidates.fit_random_forest(df, "ab", Forest(2, 2)) for df in input_dfs)
    assert_same_rows(*(candidates.apply_model(model, many_rows) for model in models))


def test_fits_that_saturate_cluster_run_sequentially(spark, many_rows, monkeypatch):
    events = []

    def fake_fit(*_):
        events.append("start")
        time.sleep(1)
        events.append("end")

    monkeypatch.setattr(Pipeline, "fit", fake_fit)
    spark.conf.set(SHARDS_SETTING, 3 * spark.sparkContext.defaultParallelism)
    fit_fns = [candidates.fit_random_forest, candidates.fit_boosted_trees] * 2
    run_concurrently(
        spark, (partial(fit_fn, many_rows.limit(50), "ab") for fit_fn in fit_fns)
    )
    assert events == ["start", "end"] * 4


def count_distributed_rows(spark, monkeypatch, fn_name: str):
    """Patch the named sharding function and return an accumulator that counts evaluations of its output rows."""
    n_evaluated = spark.sparkContext.accumulator(0)
    shard_fn = getattr(candidates, fn_name)
    counting_udf = udf(lambda label: n_evaluated.add(1) or label, "double")
    monkeypatch.setattr(
        candidates,
        fn_name,
        lambda *args: shard_fn(*args).withColumn("label", counting_udf("label")),
    )
    return n_evaluated


def test_large_boosted_trees_evaluate_each_row_once_and_match_default_fit(
    spark, many_rows, monkeypatch
):
    fit = partial(candidates.fit_boosted_trees, many_rows, "ab", trees=2, depth=2)
    n_evaluated = count_distributed_rows(spark, monkeypatch, "in_shards")
    large_model = fit()
    assert n_evaluated.value == 800
    monkeypatch.undo()
    assert_same_rows(
        *(candidates.apply_model(model, many_rows) for model in (large_model, fit()))
    )


def test_large_forest_trains_tree_batches_on_all_rows_and_averages_all_trees(
    spark, many_rows, monkeypatch
):
    subforests = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, df):
        assert (
            df.count(),
            regressor.getMaxDepth(),
            regressor.getFeatureSubsetStrategy(),
        ) == (800, 2, "all")
        subforests.append(original_fit(regressor, df))
        return subforests[-1]

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    n_evaluated = count_distributed_rows(spark, monkeypatch, "in_similar_shards")
    model = candidates.fit_random_forest(many_rows, "ab", Forest(41, 2))
    assert [forest.getNumTrees for forest in subforests] == [
        20,
        20,
        1,
    ] and n_evaluated.value == 800
    for row in records(
        candidates.apply_model(model, many_rows.where("unix_seconds(ts) IN (0, 19)"))
    ):
        tree_preds = [
            tree.predict(Vectors.dense(row["a"], row["b"]))
            for forest in subforests
            for tree in forest.trees
        ]
        assert row["prediction"] == pytest.approx(sum(tree_preds) / 41)
        assert tree_preds[:20] != tree_preds[20:40]
