"""Tests for forests, boosted trees and the recurrent network, using a brute-force reference and held-out data."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.models import packed_forest, tree_math
from hazecast.operators.training_data import default_shards
from hazecast.plans import training
from hazecast.plans.training_data_sql import TRAINING_MATRIX
from hazecast.schemas import FEATURES
from tests.support import to_sorted_pandas, closed_form_ridge, run_reference_sql, rmse


@pytest.fixture(scope="module")
def pooled_matrix(toy_dir) -> pd.DataFrame:
    return to_sorted_pandas(
        run_reference_sql(
            f"SELECT * FROM ({TRAINING_MATRIX}) WHERE label_source = 'target'", toy_dir
        )
    )


def brute_force_tree(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree by exhaustive split search and return its in-sample predictions."""
    splits = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    predictions = np.full(len(y), y.mean())
    if depth and splits:
        left_mask = min(
            splits,
            key=lambda split: y[split].var() * split.sum()
            + y[~split].var() * (~split).sum(),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = brute_force_tree(x[mask], y[mask], depth - 1)
    return predictions


def make_random_binned_rows(n_rows: int, n_bins: int, seed: int) -> tree_math.Binned:
    rng = np.random.default_rng(seed)
    labels = rng.integers(tree_math.LABEL_STEPS, size=n_rows).astype(float)
    bins = rng.integers(n_bins, size=(3, n_rows), dtype=np.uint8)
    return tree_math.Binned(
        bins, labels, rng.integers(2**64, size=n_rows, dtype=np.uint64)
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    n_rows=st.integers(8, 60),
    n_bins=st.integers(1, 30),
    depth=st.integers(1, 6),
    seed=st.integers(0, 999),
)
def test_packed_tree_matches_brute_force_on_bootstrap_sample(
    n_rows, n_bins, depth, seed
):
    rows = make_random_binned_rows(n_rows, n_bins, seed)
    sample_indices = np.arange(n_rows).repeat(rows.weights([0])[0])
    nodes = tree_math.grow_full_trees(rows, np.array([0]), 1, depth)
    thresholds = np.tile(np.arange(30.0), (3, 1))
    tree = packed_forest.pack(nodes, 1, thresholds, 0, tree_math.LABEL_STEPS)
    x = rows.bins.T[sample_indices]
    assert packed_forest.predict([tree], x) == pytest.approx(
        brute_force_tree(x, rows.labels[sample_indices], depth)
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    n_rows=st.integers(2, 200),
    n_bins=st.integers(2, 12),
    depth=st.integers(1, 8),
    seed=st.integers(0, 999),
)
def test_trees_from_block_histograms_exactly_match_in_memory_trees(
    n_rows, n_bins, depth, seed
):
    rows = make_random_binned_rows(n_rows, n_bins, seed)
    levelwise_nodes = []
    blocks = [
        tree_math.Binned(*(values[..., offset::2].copy() for values in rows))
        for offset in (0, 1)
    ]
    for tree in range(3):
        nodes = tree_math.root(tree, 3)
        for level in range(depth):
            histogram = sum(
                tree_math.histogram(block, tree, nodes, level, n_bins)
                for block in blocks
            )
            nodes = tree_math.grow_level(nodes, histogram, level, n_bins)
        levelwise_nodes += nodes.tolist()
    assert sorted(levelwise_nodes) == sorted(
        tree_math.grow_full_trees(rows, np.arange(3), 3, depth).tolist()
    )


def test_bootstrap_weights_are_independent_poisson_draws():
    weights = make_random_binned_rows(50_000, 2, 0).weights(range(4))
    assert weights.mean(axis=1) == pytest.approx(1, abs=0.02) and np.cov(
        weights
    ) == pytest.approx(np.eye(4), abs=0.03)


def test_shard_count_scales_with_rows_and_bounds_shard_size():
    assert [
        default_shards(n_rows) for n_rows in (0, 20_000, 1_000_000, 10**8, 10**12)
    ] == [1, 2, 10, 100, 500_000]


def make_binary_feature_rows(spark, label_expr: str):
    """Return 40 rows covering every combination of binary features `a` and `b`, plus a constant feature `c`."""
    columns = (
        "'A' AS city",
        "timestamp_seconds(id) AS ts",
        "id % 2 AS a",
        "id DIV 2 % 2 AS b",
        "1 AS c",
    )
    return spark.range(40).selectExpr(*columns, f"double({label_expr}) AS label")


@pytest.mark.parametrize(
    "plan",
    [
        training.train_random_forest,
        training.train_boosted_trees,
        training.train_recurrent_network,
    ],
)
def test_pooled_models_halve_mean_baseline_rmse_on_held_out_rows(
    spark, toy_dir, pooled_matrix, plan
):
    result = to_sorted_pandas(plan(spark, toy_dir))
    columns = ["city", "horizon", "ts", "label"]
    pd.testing.assert_frame_equal(result[columns], pooled_matrix[columns])
    for _, group in result.groupby("horizon"):
        train = group[group.split == "train"]
        test = group[group.split == "test"]
        assert rmse(test.label, test.prediction) <= 0.5 * rmse(
            test.label, train.label.mean()
        )


def test_importances_are_absolute_ridge_weights_and_normalized_forest_scores(
    spark, toy_dir, pooled_matrix
):
    result = to_sorted_pandas(training.feature_importance(spark, toy_dir))
    assert len(result) == 3 * len(FEATURES)
    for horizon, group in pooled_matrix.groupby("horizon"):
        actual = (
            result[result.horizon == horizon].set_index("feature").loc[list(FEATURES)]
        )
        weights, _ = closed_form_ridge(group[list(FEATURES)], group.label)
        assert list(actual.ridge_importance) == pytest.approx(np.abs(weights), abs=1e-8)
        assert actual.forest_importance.sum() == pytest.approx(1)
        assert list(actual.loc["precipitation"]) == [horizon, 0, 0]
        assert actual.forest_importance[["humidity", "wind_speed", "ozone"]].sum() < 0.1
