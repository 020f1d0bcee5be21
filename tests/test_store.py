"""Tests for feature store writes: merges, loads, compaction and failure recovery."""

import json
import math
import os
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hazecast import schemas
from hazecast.operators.history import scan_range
from hazecast.operators.merging import collapse_updates
from hazecast.sources import reports
from hazecast.sources.archive import FileArchive
from hazecast.sources.editions import AppendOnlyTable
from hazecast.sources.feature_store import FeatureStore, MergeReport
from tests.support import (
    assert_same_rows,
    deliveries,
    hour,
    locations,
    records,
    make_feature_df,
    table,
    values,
)

FIRST_DAY = date(2024, 3, 1)


def updates(spark, *rows: dict):
    """Build updates collapsed by key. By default, each targets city A at hour 0 and sets the value columns it lists."""
    update_rows = [
        dict(update_id=i, city="A", ts=hour(0), fetched_at=hour(i), supplied=list(row))
        | row
        for i, row in enumerate(rows)
    ]
    return collapse_updates(table(spark, schemas.FEATURE_UPDATES, update_rows))


def make_daily_payload(day: int, us_aqi: list, **overrides) -> dict:
    hourly = dict(
        time=[f"2024-03-{day:02}T{i:02}:00" for i in range(len(us_aqi))], us_aqi=us_aqi
    )
    return (
        dict(
            file_name=f"raw_2024-03-{day:02}.json",
            body=dict(air_quality=dict(hourly=hourly)),
        )
        | overrides
    )


def test_upsert_sets_only_supplied_columns_and_is_idempotent(spark, service):
    store = service.adopt(
        make_feature_df(spark, [dict(us_aqi=80.0, pm2_5=25.0, written_at=hour(10**6))])
    ).store
    updates_df = updates(
        spark,
        dict(us_aqi=math.nan),
        dict(ts=hour(30)),
        dict(pm2_5=1.0, supplied=["PM2_5"]),
    )

    assert store.upsert(updates_df, "load") == MergeReport(
        1, 1, 0, FIRST_DAY, date(2024, 3, 2)
    )
    assert [
        (row["us_aqi"], row["pm2_5"]) for row in records(store.current(), "ts")
    ] == [(None, 25), (None, None)]

    assert store.upsert(updates_df, "load").n_written == 0
    assert store.versions().count() == 3
    assert store.upsert(updates_df.limit(0), "nothing") == MergeReport()


def test_upsert_retry_completes_partial_write(spark, service, monkeypatch):
    store = service.adopt(make_feature_df(spark, [dict(us_aqi=1.0)])).store
    updates_df = updates(
        spark, *(dict(ts=hour(24 * day), us_aqi=50.0) for day in range(4))
    )
    original_append = FeatureStore.append

    def append_two_days_then_fail(self, df, *aggregates):
        original_append(self, df.where(col("ts") < hour(48)))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureStore, "append", append_two_days_then_fail)
        store.upsert(updates_df, "load")

    assert store.upsert(updates_df, "load").n_written == 2
    assert values(store.current(), "us_aqi") == [50] * 4
    assert store.versions().count() == 5


def test_revisions_are_order_independent(spark, service):
    revisions = [
        dict(
            update_id=1,
            fetched_at=hour(4),
            supplied=["us_aqi", "pm2_5", "pm10"],
            us_aqi=1.0,
            pm2_5=1.0,
            pm10=1.0,
        ),
        dict(
            update_id=2,
            fetched_at=hour(5),
            supplied=["us_aqi", "pm2_5"],
            us_aqi=2.0,
            pm2_5=2.0,
        ),
        dict(update_id=3, fetched_at=hour(9), supplied=["us_aqi"], us_aqi=None),
    ]
    order_by_city = dict(zip("ABCDEF", permutations(revisions)))
    stored_rows = [
        dict(city=city, ts=hour(0), written_at=hour(5), us_aqi=9.0, pm2_5=9.0, pm10=9.0)
        for city in order_by_city
    ]
    store = service.adopt(make_feature_df(spark, stored_rows)).store
    for step in (0, 1, 2, 0):
        store.revise(
            updates(
                spark,
                *(
                    order[step] | dict(city=city)
                    for city, order in order_by_city.items()
                ),
            ),
            "revisions",
        )

    actual = [
        (row["us_aqi"], row["pm2_5"], row["pm10"], row["written_at"])
        for row in records(store.current())
    ]
    assert actual == [(None, 2, 9, hour(9))] * 6


def test_compaction_keeps_current_rows_and_uncommitted_output_is_ignored(
    spark, service
):
    store = service.adopt(
        make_feature_df(
            spark, [dict(us_aqi=1.0), dict(ts=hour(0), us_aqi=None), dict(us_aqi=3.0)]
        )
    ).store
    uncommitted_dir = Path(service.path("features/edition=000002/utc_date=2024-03-01"))
    uncommitted_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file left by an interrupted write.
    (uncommitted_dir / "part-0.parquet").write_text("PAR1")
    assert store.versions().count() == 3

    assert values(store.compact(), "n_versions", "ts") == [2, 1]
    assert values(store.versions(), "us_aqi", "ts") == [None, 3]
    store.upsert(updates(spark, dict(us_aqi=7.0)), "load")
    assert values(store.current(), "us_aqi", "ts") == [7, 3]


def test_scan_range_supports_optional_bounds_cities_and_limit(spark, either_route):
    features_df = make_feature_df(
        spark, [dict(city=city, ts=hour(i)) for city in "AB" for i in range(12)]
    )

    def scan(**kwargs) -> list[tuple]:
        return [
            (row["city"], row["ts"], row["row_no"])
            for row in records(scan_range(features_df, **kwargs), "city", "ts")
        ]

    assert len(scan()) == 24
    assert scan(start=hour(11)) == [("A", hour(11), 1), ("B", hour(11), 1)]
    assert scan(end=hour(1), cities=["B"]) == [("B", hour(0), 1), ("B", hour(1), 2)]
    assert scan(start=hour(2), limit=1) == [("A", hour(2), 1), ("B", hour(2), 1)]


def test_backfill_derives_targets_from_future_raw_means_and_quarantines_corrupt_files_once(
    spark, service
):
    payloads_df = deliveries(
        spark,
        make_daily_payload(1, [10]),
        make_daily_payload(2, [10, None, 30]),
        make_daily_payload(3, [30]),
        make_daily_payload(3, [], body="{"),
        make_daily_payload(4, [840]),
        make_daily_payload(5, [50]),
    )
    loader = service.loader(locations(spark, dict(city="A")))

    dry_run = loader.backfill(payloads_df, FIRST_DAY, date(2024, 3, 4), save=False)
    assert (dry_run.rows.count(), dry_run.rejected.count()) == (5, 1)
    assert not Path(service.home).exists()

    first_run, second_run = (
        loader.backfill(payloads_df, FIRST_DAY, date(2024, 3, 4)) for _ in range(2)
    )
    assert (
        first_run.n_payloads,
        first_run.n_rejected,
        first_run.merge.n_written,
        second_run.merge.n_written,
    ) == (4, 1, 5, 0)
    earliest_row = records(service.store.current(), "ts")[0]
    assert [earliest_row[name] for name in schemas.TARGETS] == [20, None, 840]
    assert [
        (row["payload_id"], row["verdict"], row["body"])
        for row in records(service.quarantine.read())
    ] == [(3, "corrupt", "{")]

    loader.backfill(payloads_df, date(2024, 3, 3), date(2024, 3, 6))
    skipped_df = reports.read(
        spark,
        service.path("skipped_days"),
        "csv",
        "city STRING, day DATE, reason STRING",
    )
    assert [(row["day"].day, row["reason"]) for row in records(skipped_df, "day")] == [
        (3, "the body is not one complete JSON object"),
        (6, "there is no file"),
    ]


def test_streaming_load_after_batch_load_resolves_conflicts_by_fetch_time(
    spark, service
):
    loader = service.loader(locations(spark))
    loader.load_day(
        deliveries(spark, make_daily_payload(1, [50, 50], fetched_at=hour(3))),
        FIRST_DAY,
    )
    newer = make_daily_payload(1, [300], fetched_at=hour(5))
    older = make_daily_payload(1, [7, 7], fetched_at=hour(1))
    loader.load_arrivals(
        deliveries(spark, newer | dict(payload_id=8), older | dict(payload_id=9))
    )
    assert [
        (row["us_aqi"], row["update_id"])
        for row in records(service.store.current(), "ts")
    ] == [(300, 8), (50, 0)]


def test_row_ids_are_unique_across_upserts(spark, service):
    store = service.adopt(make_feature_df(spark, [{}] * 5)).store
    for load_no in range(2):
        updates_df = updates(
            spark, *(dict(ts=hour(i), us_aqi=float(load_no)) for i in range(3, 20))
        )
        store.upsert(updates_df.repartition(3), f"load {load_no}")
    assert (
        len(set(values(store.versions(), "row_id"))) == store.versions().count() == 39
    )


def test_refresh_processes_each_payload_exactly_once_after_failure(
    spark, service, monkeypatch
):
    loader = service.adopt(
        make_feature_df(spark, [dict(us_aqi=1.0, written_at=hour(99))])
    ).loader(locations(spark))
    payloads = [
        make_daily_payload(
            1, us_aqi, file_name="range_x.json", fetched_at=hour(fetch_hour)
        )
        for fetch_hour, us_aqi in ((5, [10, 10]), (2, [20, 20, 20]), (9, [30]))
    ]
    original_revise = FeatureStore.revise

    def revise_then_fail(*args, **kwargs):
        original_revise(*args, **kwargs)
        raise InterruptedError

    assert loader.refresh(deliveries(spark, *payloads[:1])).n_payloads == 1
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeatureStore, "revise", revise_then_fail)
        loader.refresh(deliveries(spark, *payloads[:2]))
    assert loader.refresh(deliveries(spark, *payloads)).n_payloads == 1

    files_before = sorted(Path(service.home).rglob("*"))
    assert loader.refresh(deliveries(spark, *payloads)).n_payloads == 0
    assert sorted(Path(service.home).rglob("*")) == files_before
    assert values(service.store.current(), "us_aqi", "ts") == [30, 10, 20]
    counts_df = service.refreshed.read().select(
        "run_no", "n_inserted", "n_overwritten", "n_outdated"
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 1, 1, 0),
        (2, 1, 0, 2),
        (3, 0, 1, 0),
    ]


def test_replay_orders_files_by_fetch_time_not_modification_time(
    spark, service, tmp_path
):
    for name, us_aqi, fetched_at, mtime in (
        ("new", 90, "09:00:00.25", 1000),
        ("old", 10, "01:00:00", 2000),
    ):
        path = tmp_path / "raw" / name / "B" / "raw_2024-03-01.json"
        path.parent.mkdir(parents=True)
        envelope = dict(city="B", fetched_at=f"2024-03-01T{fetched_at}")
        path.write_text(json.dumps(make_daily_payload(1, [us_aqi])["body"] | envelope))
        os.utime(path, (mtime, mtime))
    assert (
        service.loader(locations(spark)).replay(str(tmp_path / "raw")).n_payloads == 1
    )
    assert values(service.store.current(), "us_aqi") == [90]


def test_file_archive_round_trips_payloads_without_duplicates(spark, service):
    payloads_df = deliveries(
        spark,
        make_daily_payload(1, [1], city='Érle, "Old/Town" 雾'),
        make_daily_payload(2, [], body=None),
        make_daily_payload(3, [], body="µg/m³\r\n"),
    )
    archive = FileArchive(spark, service.path("a folder with spaces"))
    archive.add(payloads_df.union(payloads_df))
    archive.add(payloads_df)
    assert_same_rows(archive.deliveries(), payloads_df)


def test_archive_on_hadoop_filesystem_is_scanned_once(
    spark, service, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./shared", tmp_path.as_uri()
    )
    archive = FileArchive(spark, "viewfs://archives/shared/raw")
    scan_calls = []
    original_scan = FileArchive.scan
    archive.add(
        deliveries(spark, make_daily_payload(1, [10, 20]), make_daily_payload(2, [30]))
    )
    archived_bodies = [
        json.loads(path.read_text())
        for path in tmp_path.glob("raw/deliveries/**/part-*")
    ]
    assert (
        len(archived_bodies) == 2
        and make_daily_payload(2, [30])["body"] in archived_bodies
    )

    monkeypatch.setattr(
        FileArchive, "scan", lambda self: scan_calls.append(self) or original_scan(self)
    )
    service.loader(locations(spark)).replay(archive.folder)
    assert (
        values(service.store.current(), "us_aqi", "ts") == [10, 20, 30]
        and len(scan_calls) == 1
    )


def test_archive_ignores_files_not_committed_to_manifest(spark, service, monkeypatch):
    def fail_append(*_):
        raise InterruptedError

    archive = FileArchive(spark, service.path("raw"))
    payloads_df = deliveries(
        spark, make_daily_payload(1, [10]), make_daily_payload(2, [20])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "append", fail_append)
        archive.add(payloads_df)
    assert archive.deliveries().isEmpty()
    archive.add(payloads_df)
    assert_same_rows(archive.deliveries(), payloads_df)


def test_replay_loads_directory_without_manifest(spark, service, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "raw_2024-03-01.json").write_text(
        json.dumps(make_daily_payload(1, [10, 20])["body"] | dict(city="B"), indent=2)
    )
    # Simulate an HTML error page saved in place of a JSON payload.
    (raw_dir / "raw_2024-03-02.json").write_text("<html/>")
    (raw_dir / "notes.json").write_text("{}")

    result = service.loader(locations(spark)).replay(str(raw_dir))
    assert (result.n_payloads, result.n_rejected, result.merge.n_inserted) == (2, 1, 2)
    assert [
        (row["city"], row["us_aqi"]) for row in records(service.store.current(), "ts")
    ] == [("B", 10), ("B", 20)]
