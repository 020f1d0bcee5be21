"""Tests that per-task memory and runtime stay bounded for loads, archives and streams as tables grow."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from hazecast.operators import crowding, merging
from hazecast.plans import store, store_sql
from hazecast.sources.archive import FileArchive
from hazecast.sources.feature_store import FeatureStore
from hazecast.sources.tables import Tables
from hazecast.streaming import thinning
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    hour,
    records,
    make_feature_df,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_partition_counts(keys: list[str], plan: str) -> list[int]:
    """Return the partition count of each shuffle on exactly these keys."""
    key_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\({key_pattern}(\d+)\)", plan
        )
    ]


@pytest.mark.parametrize("n_files", [0, 1200])
def test_mounted_archive_writes_files_directly_and_reads_few_partitions(
    spark, tmp_path, monkeypatch, n_files
):
    columns = (
        "'A' AS city",
        "'raw_.json' AS file_name",
        "timestamp_seconds(id) AS fetched_at",
    )
    files_df = spark.range(n_files).selectExpr(
        "id AS payload_id", *columns, "concat('[\\n', id, '\\n]') AS body"
    )
    archive = FileArchive(spark, f"{tmp_path}/50% raw")
    with monkeypatch.context() as patch:
        patch.delattr(DataFrameWriter, "partitionBy")
        archive.add(files_df)
    assert len(list(tmp_path.glob("*/deliveries/*/shelf=*/payload_id=*/*"))) == n_files
    assert (
        archive.scan().files.rdd.getNumPartitions()
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert_same_rows(archive.deliveries(), files_df)


def test_read_partition_count_scales_with_store_size(spark, service, monkeypatch):
    monkeypatch.setattr(crowding, "MAX_SORTED_ROWS", 4)
    current_df = service.adopt(
        make_feature_df(spark, [dict(ts=hour(i // 2)) for i in range(48)])
    ).store.current()
    assert current_df.rdd.getNumPartitions() == 12
    assert values(current_df, "row_id", "ts") == list(range(1, 48, 2))


def test_large_update_batch_is_repartitioned_before_merging(
    spark, toy_dir, plan_of, monkeypatch, either_route
):
    updates_df = Tables(spark, toy_dir).feature_updates
    updates_df = updates_df.union(
        updates_df.orderBy("update_id").limit(1).crossJoin(spark.range(9)).drop("id")
    )
    expected_df = merging.collapse_updates(updates_df)
    monkeypatch.setattr(crowding, "MAX_SORTED_ROWS", 3 * updates_df.count() / 10.5)
    merged_df = merging.collapse_updates(updates_df)
    assert 11 in get_shuffle_partition_counts(["city", "ts"], plan_of(merged_df))
    assert records(merged_df, "city", "ts") == records(expected_df, "city", "ts")


def test_backfill_labels_and_merges_rows_after_one_shuffle(
    spark, toy_dir, plan_of, monkeypatch
):
    plans, original_upsert = [], FeatureStore.upsert

    def spy_upsert(feature_store, changes, name):
        plans.append(plan_of(changes))
        return original_upsert(feature_store, changes, name)

    monkeypatch.setattr(FeatureStore, "upsert", spy_upsert)
    monkeypatch.setattr(crowding, "MAX_SORTED_ROWS", 200)
    assert_same_rows(
        store.backfill_features(spark, toy_dir),
        run_reference_sql(store_sql.BACKFILL_FEATURES, toy_dir),
    )
    assert not re.search(r"hashpartitioning\(city#\w+, ts#", plans[0])
    assert (
        min(
            get_shuffle_partition_counts(["payload_id"], plans[0])
            + get_shuffle_partition_counts(["city", "utc_date"], plans[0])
        )
        > 8
    )


def test_forecast_weather_load_parses_payloads_before_any_shuffle(
    spark, toy_dir, service, plan_of
):
    tables = Tables(spark, toy_dir)
    load = partial(service.loader(tables.locations).load_forecast_weather, save=False)
    baseline = load(tables.raw_payloads)
    with_duplicates = load(tables.raw_payloads.union(tables.raw_payloads))
    assert "Exchange" not in plan_of(baseline.rejected).split("parseJson", 1)[1]
    assert_same_rows(with_duplicates.rows, baseline.rows)
    assert with_duplicates.rejected.count() == baseline.rejected.count() > 0


def test_prefilter_keeps_only_versions_at_latest_timestamp_per_city(spark):
    columns = (
        "id AS row_id",
        "nullif(string(id % 3), '0') AS city",
        "timestamp_seconds(id % 60000) AS ts",
    )
    df = spark.range(120_000, numPartitions=1).selectExpr(*columns)
    df = df.union(spark.sql("SELECT -1L, 'undated', timestamp(NULL)"))
    latest_row_ids = values(thinning.prefilter_latest(df), "row_id", "row_id")
    assert latest_row_ids == [-1, *range(59_997, 60_000), *range(119_997, 120_000)]


def test_prefilter_keeps_all_cities_when_buffer_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(thinning, "_MAX_ROWS_HELD", 1000)
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(id) AS city", "timestamp_seconds(id) AS ts"
    )
    assert_same_rows(thinning.prefilter_latest(df), df)
