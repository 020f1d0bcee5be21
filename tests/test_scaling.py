"""Scalability tests that check computation, shuffles and sorts stay bounded as tables grow."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from hazecast.models import tree_math
from hazecast.operators import crowding, history, merging, versions
from hazecast.plans import analysis, forecasts, store, store_sql, training_data
from hazecast.schemas import FEATURE_UPDATES
from hazecast.sources.tables import Tables
from hazecast.streaming import landing, means
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    groups_limited_to,
    hour,
    make_feature_df,
    table,
    values,
)

PARTIAL_WINDOW_GROUP_LIMIT = "row_number(), 1, Partial"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def test_tree_evaluates_splits_only_at_bin_boundaries(monkeypatch):
    rng = np.random.default_rng(0)
    candidate_counts = []
    original_gain = tree_math._gain
    bins = np.array([np.zeros(500), np.arange(500) % 4], np.uint8)
    binned_rows = tree_math.Binned(
        bins, 1000.0 * (bins[1] > 1), rng.integers(2**64, size=500, dtype=np.uint64)
    )
    monkeypatch.setattr(
        tree_math,
        "_gain",
        lambda left, *args: candidate_counts.append(left.size)
        or original_gain(left, *args),
    )
    nodes = np.sort(
        tree_math.grow_full_trees(binned_rows, np.arange(1), 1, 1), order="code"
    )
    assert (nodes["feature"][0], nodes["cut"][0], list(nodes["mean"][1:])) == (
        1,
        1,
        [0, 1000],
    )
    assert sum(candidate_counts) == 3


def test_prefilter_drops_most_unmatched_rows_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 10)
    candidate_ids = values(
        versions.prefilter_by_keys(spark.range(20_000), spark.range(1000), 1000),
        "id",
        "id",
    )
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) < 1400


def test_full_store_read_avoids_map_side_sort(spark, service, plan_of):
    current_df = service.adopt(
        make_feature_df(spark, [dict(ts=hour(0)), dict(ts=hour(0)), dict(ts=hour(30))])
    ).store.current()
    assert PARTIAL_WINDOW_GROUP_LIMIT not in plan_of(current_df)
    assert values(current_df, "row_id", "ts") == [1, 2]


def test_shifted_targets_by_time_scales_partitions_with_row_count(spark, tmp_path):
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    features_df = make_feature_df(
        spark, [dict(city=str(i // 5), us_aqi=1.0) for i in range(10 * n_partitions)]
    )
    features_df.write.parquet(f"{tmp_path}/feature_store.parquet")
    with groups_limited_to(spark, 10):
        assert (
            training_data.shifted_targets_by_time(
                spark, str(tmp_path)
            ).rdd.getNumPartitions()
            == n_partitions
        )


def test_ingest_summary_prefilters_before_shuffle_above_broadcast_limit(
    spark, toy_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 0)
    summary_df = store.ingest_summary(spark, toy_dir)
    assert "BroadcastHashJoin LeftSemi" in plan_of(summary_df)
    assert_same_rows(summary_df, run_reference_sql(store_sql.INGEST_SUMMARY, toy_dir))


@pytest.mark.parametrize(
    "load",
    [
        store.hourly_refresh,
        store.feature_upsert,
        store.backfill_features,
        store.repopulate_forecast_weather,
    ],
)
def test_load_matches_reference_sql_above_broadcast_limit(
    spark, toy_dir, plan_of, monkeypatch, load
):
    monkeypatch.setattr(versions, "MAX_BROADCAST_KEYS", 0)
    loaded_df = load(spark, toy_dir)
    assert PARTIAL_WINDOW_GROUP_LIMIT not in plan_of(loaded_df)
    assert_same_rows(
        loaded_df, run_reference_sql(getattr(store_sql, load.__name__.upper()), toy_dir)
    )


def test_rolling_means_shuffle_readings_and_hourly_aggregates_once_each(
    spark, tmp_path, plan_of, monkeypatch
):
    rolling_means = means.RollingMeans(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(
        rolling_means.figures, "append", lambda df: plans.append(plan_of(df))
    )
    rolling_means._absorb(
        make_feature_df(spark, [dict(ts=hour(12), us_aqi=1.0)]).selectExpr(
            "*", "date(ts) AS utc_date"
        ),
        0,
    )
    assert (
        sum(
            "ts" in columns or "hour" in columns
            for columns in get_shuffled_columns(plans[0])
        )
        == 2
    )
    assert PARTIAL_WINDOW_GROUP_LIMIT not in plans[0]


def test_compaction_shuffles_store_once(spark, service, plan_of, monkeypatch):
    feature_store = service.store
    plans = []
    original_writer = service.store._writer
    monkeypatch.setattr(
        feature_store,
        "_writer",
        lambda df, schema: plans.append(plan_of(df)) or original_writer(df, schema),
    )
    compacted_df = feature_store.compact(
        make_feature_df(spark, [dict(ts=hour(0)), dict(ts=hour(0)), dict(ts=hour(30))])
    )
    assert values(compacted_df, "n_versions", "ts") == [2, 1]
    assert len(get_shuffled_columns(plans[0])) == 1


def test_latest_rows_sorts_only_versions_at_latest_timestamp(spark, plan_of):
    features_df = make_feature_df(
        spark,
        [dict(ts=hour(9)), dict(ts=hour(9)), dict(ts=hour(1)), dict(city="B", ts=None)],
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(history.latest_rows(features_df))
    assert values(
        history.prefilter_to_latest(features_df, ["city"]), "row_id", "row_id"
    ) == [0, 1, 3]
    assert values(history.latest_rows(features_df), "row_id", "city") == [1, 3]


@pytest.mark.parametrize(
    "plan", [analysis.approx_feature_profile, training_data.approx_pooled_fill]
)
def test_pooled_statistics_avoid_map_side_sort(spark, toy_dir, plan_of, plan):
    with groups_limited_to(spark, 100):
        assert PARTIAL_WINDOW_GROUP_LIMIT not in plan_of(plan(spark, toy_dir))


def test_replay_sorts_only_latest_rows_per_issue_time(spark, toy_dir, plan_of):
    assert re.search(
        r"Left keys \[1\]: \[xxhash64\(city#",
        plan_of(forecasts.forecast_replay(spark, toy_dir)),
    )


def test_forecast_sorts_only_latest_rows_per_city(spark, toy_dir, plan_of):
    assert re.search(
        r"Left keys \[1\]: \[xxhash64\(city#",
        plan_of(forecasts.forecast_three_day(spark, toy_dir)),
    )


@pytest.mark.parametrize(
    ("n_rows", "n_batches"),
    [
        (60, 3),
        (1, 4),
    ],
)
def test_replay_table_splits_into_batches_without_partitioned_write(
    spark, tmp_path, monkeypatch, n_rows, n_batches
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    df = spark.range(n_rows, numPartitions=1)
    batches = []
    stream = landing.replay_table(df, f"{tmp_path}/landing", ["id"], n_batches)
    writer = landing.for_each_batch(
        stream,
        lambda batch_df, _: batches.append(values(batch_df, "id")),
        f"{tmp_path}/checkpoint",
    )
    landing.catch_up(writer)
    assert len(batches) == n_batches and sorted(
        row_id for batch in batches for row_id in batch
    ) == list(range(n_rows))


def test_training_matrix_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    n_cities = spark.sparkContext.defaultParallelism
    features_df = make_feature_df(
        spark, [dict(city=str(i // 20), us_aqi=float(i)) for i in range(20 * n_cities)]
    )
    features_df.write.parquet(f"{tmp_path}/feature_store.parquet")
    baseline_df = training_data.training_matrix(spark, str(tmp_path))
    monkeypatch.setattr(crowding, "MAX_SORTED_ROWS", 20)
    matrix_df = training_data.training_matrix(spark, str(tmp_path))
    assert (matrix_df.rdd.getNumPartitions(), matrix_df.count()) == (
        3 * n_cities,
        60 * n_cities,
    )
    assert_same_rows(matrix_df, baseline_df)


def test_summarize_loads_prunes_unaffected_days_when_keys_exceed_filter_capacity(
    spark, monkeypatch
):
    updates = [
        dict(update_id=i, city="A", ts=hour(i), fetched_at=hour(0), supplied=[])
        for i in range(48)
    ]
    stored_df = make_feature_df(spark, [dict(city="A", ts=hour(i)) for i in range(480)])
    captured_dfs = []
    monkeypatch.setattr(versions, "_MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(
        merging,
        "current_rows",
        lambda df: captured_dfs.append(df) or history.current_rows(df),
    )
    assert values(
        merging.summarize_loads(stored_df, table(spark, FEATURE_UPDATES, updates)),
        "n_unchanged",
    ) == [48]
    assert captured_dfs[0].count() == 48


def test_ingest_summary_scales_partitions_with_update_count(
    spark, toy_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(
        crowding,
        "MAX_SORTED_ROWS",
        Tables(spark, toy_dir).feature_updates.count() // 10,
    )
    summary_df = store.ingest_summary(spark, toy_dir)
    n_update_partitions, n_store_partitions = map(
        int,
        re.findall(r"hashpartitioning\(city#\d+, ts#\d+, (\d+)\)", plan_of(summary_df)),
    )
    assert n_update_partitions == n_store_partitions >= 20
    assert_same_rows(summary_df, run_reference_sql(store_sql.INGEST_SUMMARY, toy_dir))
