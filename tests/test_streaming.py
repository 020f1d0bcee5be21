"""Tests for streaming jobs with late-arriving revisions, restarts and partially failed micro-batches."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazecast import schemas
from hazecast.concurrency import run_concurrently
from hazecast.plans import streams
from hazecast.plans.streams_sql import STREAM_FORECAST_ALERTS
from hazecast.sources.versioned_table import VersionedTable
from hazecast.streaming.alerts import LiveForecasts
from hazecast.streaming.features import ingest_payloads
from hazecast.streaming.landing import catch_up, read_landing, replay_table
from hazecast.streaming.means import DailyMeans, RollingMeans
from tests.support import (
    arrow_table,
    assert_same_rows,
    deliveries,
    run_reference_sql,
    hour,
    locations,
    records,
    make_feature_df,
    table,
    values,
)

MODEL = dict(
    model_id=1,
    city="A",
    horizon=1,
    promoted=True,
    feature_names=["pm10"],
    weights=[1.0],
    intercept=0.0,
)


@pytest.fixture
def land(spark, service):
    """Provide a function that appends a DataFrame to a landing directory and returns a stream reading from it."""

    def append_to_landing(df, folder="landing"):
        df.coalesce(1).write.mode("append").parquet(service.path(folder))
        return read_landing(spark, service.path(folder), df.schema)

    return append_to_landing


@contextmanager
def stopping_after_a_write() -> Iterator[None]:
    original_append = VersionedTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "append", append_then_fail)
        yield


def test_replay_table_emits_each_row_exactly_once_across_batches(spark, service):
    batches = []
    stream = replay_table(
        make_feature_df(spark, [{}] * 60), service.path("landing"), ["row_id"]
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "row_id"))
    )
    catch_up(writer.option("checkpointLocation", service.path("checkpoint")))
    assert len(batches) == 3
    assert sorted(row_id for batch in batches for row_id in batch) == list(range(60))


def test_late_payload_updates_only_columns_not_set_by_newer_payloads(
    spark, service, land
):
    columnar_body = dict(
        air_quality=dict(hourly=dict(time=["2024-03-01T00:00"], us_aqi=[70]))
    )
    record_body = dict(
        source="openweather",
        air_quality=dict(hourly=[dict(timestamp="2024-03-01T00:00", aqi=4, pm10=5)]),
    )
    # Simulate a truncated JSON body.
    truncated_payload = dict(payload_id=9, body='{"air_qua')

    def ingest(*payloads):
        catch_up(
            ingest_payloads(
                land(deliveries(spark, *payloads)),
                service.loader(locations(spark)),
                service.path("checkpoint"),
            )
        )

    with stopping_after_a_write():
        ingest(
            dict(payload_id=1, fetched_at=hour(9), body=columnar_body),
            truncated_payload,
        )
    ingest(dict(payload_id=2, fetched_at=hour(1), body=record_body), truncated_payload)

    (row,) = records(service.store.current())
    assert (row["us_aqi"], row["pm10"], row["aqi"], row["update_id"]) == (
        70,
        None,
        4,
        1,
    )
    assert service.store.versions().count() == 2
    assert values(service.quarantine.read(), "payload_id") == [9]


def test_daily_peak_excludes_superseded_values(spark, service, land):
    daily_means = DailyMeans(spark, service.path("means"))
    initial_rows = [
        dict(us_aqi=300.0),
        dict(us_aqi=50.0, written_at=hour(5)),
        dict(us_aqi=70.0),
        dict(ts=hour(24), us_aqi=9.0),
    ]
    catch_up(daily_means.follow(land(make_feature_df(spark, initial_rows))))
    revision_stream = land(
        make_feature_df(
            spark,
            [
                dict(us_aqi=None, written_at=hour(1)),
                dict(us_aqi=400.0, written_at=hour(4)),
            ],
        )
    )
    with stopping_after_a_write():
        catch_up(daily_means.follow(revision_stream))
    catch_up(daily_means.follow(revision_stream))

    actual = [
        (row["n_rows"], row["n_values"], row["mean_aqi"], row["peak_aqi"])
        for row in records(daily_means.read(), "utc_date")
    ]
    assert actual == [(3, 2, 60, 70), (1, 1, 9, 9)]


def test_revisions_update_and_retract_rolling_means_across_days(spark, service, land):
    rolling_means = RollingMeans(spark, service.path("means"))

    def process_rows(*rows: dict) -> dict:
        catch_up(rolling_means.follow(land(make_feature_df(spark, list(rows)))))
        return {
            row["period_end"]: row["mean_aqi"] for row in records(rolling_means.read())
        }

    assert process_rows(*(dict(ts=hour(i), us_aqi=10.0) for i in range(12, 37))) == {
        hour(36): 10,
        hour(37): 10,
    }
    assert process_rows(dict(ts=hour(36), us_aqi=34.0, written_at=hour(1))) == {
        hour(36): 10,
        hour(37): 11,
    }
    assert process_rows(dict(ts=hour(12), us_aqi=None, written_at=hour(1))) == {
        hour(37): 11
    }


def test_newer_row_clears_alert_and_late_row_is_ignored(spark, service, land):
    models_df = table(spark, schemas.MODEL_REGISTRY, [MODEL])
    live_forecasts = LiveForecasts(spark, service.path("live"))
    locations_df = locations(spark, dict(city="A"))

    def process_row(**row) -> tuple:
        catch_up(
            live_forecasts.follow(
                land(make_feature_df(spark, [row])), lambda: models_df, locations_df
            )
        )
        current_forecast = records(live_forecasts.forecasts.current(), "horizon")[0]
        return (
            current_forecast["row_id"],
            current_forecast["alert_level"],
            values(live_forecasts.alert_log.versions(), "row_id"),
        )

    with stopping_after_a_write():
        process_row(row_id=1, ts=hour(5), pm10=250.0)
    assert process_row(row_id=2, ts=hour(4), pm10=300.0) == (1, "hazardous", [1])
    assert process_row(row_id=3, ts=hour(5), pm10=20.0) == (3, None, [1])


def test_running_stream_uses_newly_promoted_model(spark, service, land):
    live_forecasts = LiveForecasts(spark, service.path("live"))
    registry = service.registry
    registry.register(
        table(spark, schemas.MODEL_REGISTRY, [MODEL | dict(model_version="first")])
    )
    feature_stream = land(make_feature_df(spark, [dict(pm10=10.0)]))
    query = live_forecasts.follow(
        feature_stream, registry.read, locations(spark, dict(city="A"))
    ).start()
    try:
        query.processAllAvailable()
        registry.register(
            table(
                spark,
                schemas.MODEL_REGISTRY,
                [MODEL | dict(model_version="next", intercept=5.0)],
            )
        )
        land(make_feature_df(spark, [dict(ts=hour(1), pm10=10.0)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        live_forecasts.forecasts.versions().where("horizon = 1"), "raw_aqi", "batch_id"
    ) == [10, 15]


def test_model_promotion_raises_and_clears_alert_without_new_features(
    spark, service, land
):
    live_forecasts = LiveForecasts(spark, service.path("live"))
    locations_df = locations(spark, dict(city="A"))
    feature_stream = land(make_feature_df(spark, [dict(pm10=100.0)]))

    def process_models(*entries: dict) -> tuple:
        model_stream = land(
            table(spark, schemas.MODEL_REGISTRY, [MODEL | entry for entry in entries]),
            "models",
        )
        catch_up(
            live_forecasts.follow_with_promotions(
                feature_stream, model_stream, locations_df
            )
        )
        current_forecast = records(live_forecasts.forecasts.current(), "horizon")[0]
        return (
            current_forecast["production_id"],
            current_forecast["forecast_aqi"],
            values(live_forecasts.alert_log.versions(), "production_id"),
        )

    with stopping_after_a_write():
        process_models(dict(model_id=5, intercept=150.0))
    assert process_models(
        dict(model_id=4),
        dict(model_id=6, promoted=False),
        dict(model_id=3, horizon=None),
    ) == (5, 250, [5])
    assert process_models(dict(model_id=7, weights=None)) == (7, None, [5])
    assert process_models(dict(model_id=8, horizon=None)) == (None, None, [5])


def test_feature_and_model_streams_converge_to_batch_result(spark, toy_dir):
    expected = run_reference_sql(STREAM_FORECAST_ALERTS, toy_dir)
    assert_same_rows(
        streams.stream_model_promotions(spark, toy_dir).select(*expected.column_names),
        expected,
    )


def test_files_read_per_batch_stay_bounded_over_thirty_days(
    spark, service, tmp_path, monkeypatch
):
    for day in range(30):
        row = dict(
            row_id=day,
            city="A",
            ts=hour(24 * day),
            written_at=hour(24 * day),
            us_aqi=300.0,
            pm10=300.0,
        )
        Path(tmp_path, "days").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table(schemas.FEATURE_STORE, [row]),
            path := tmp_path / "days" / f"{day}.parquet",
        )
        os.utime(path, (day + 1, day + 1))

    original_versions = VersionedTable.versions
    file_counts = []

    def read_versions_and_count_files(self, days=None):
        df = original_versions(self, days)
        file_counts.extend([len(df.inputFiles())] if days else [])
        return df

    monkeypatch.setattr(VersionedTable, "versions", read_versions_and_count_files)
    feature_stream = read_landing(
        spark, str(tmp_path / "days"), schemas.FEATURE_STORE, files_per_batch=1
    )
    live_forecasts = LiveForecasts(spark, service.path("live"))
    rolling_means = RollingMeans(spark, service.path("means"))
    models_df = table(spark, schemas.MODEL_REGISTRY, [MODEL])
    locations_df = locations(spark, dict(city="A", calibrate=False))
    writers = live_forecasts.follow(
        feature_stream, lambda: models_df, locations_df
    ), rolling_means.follow(feature_stream)
    run_concurrently(spark, [partial(catch_up, writer) for writer in writers])

    assert len(file_counts) == 60 and max(file_counts) == 2
    assert (
        live_forecasts.alert_log.versions().count()
        == len(live_forecasts.alert_log.versions().inputFiles())
        == 30
    )
    assert len(live_forecasts.forecasts.versions().inputFiles()) < 10
