"""Tests for forecast edge cases and the output files of the publishing and analysis jobs."""

import csv
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
from pyspark.sql.functions import col, lit

from hazecast import schemas
from hazecast.jobs import analysis, publishing
from hazecast.operators import forecast, standing
from hazecast.operators.scoring import with_linear_prediction
from hazecast.plans import SNAPSHOT_TIME, analysis_sql, forecasts
from hazecast.plans.forecasts_sql import FORECAST_THREE_DAY
from hazecast.sources import reports
from hazecast.sources.tables import Tables
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    run_reference_sql,
    hour,
    locations,
    records,
    make_feature_df,
    table,
    values,
)

FAIR_WEATHER = dict(temperature_max=20.0, humidity=50.0)


def make_pm10_identity_models(spark, *keys: tuple[str, int]):
    """Build a registry with one model per (city, horizon) key, each predicting the input PM10 unchanged."""
    defaults = dict(
        promoted=True,
        feature_names=["pm10"],
        weights=[1.0],
        intercept=0.0,
        metrics=dict(model="Ridge", rmse=2.0),
    )
    entries = [
        defaults | dict(model_id=i, city=city, horizon=horizon)
        for i, (city, horizon) in enumerate(keys)
    ]
    return table(spark, schemas.MODEL_REGISTRY, entries)


def read_csv_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(max(Path(folder).iterdir()).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_horizons_use_local_calendar_days(spark):
    local_midnight = datetime(2024, 1, 9, 19, tzinfo=UTC)
    hour_offsets = (-0.25, 0, 24, 48, 95, 96)
    features_df = make_feature_df(
        spark,
        [
            FAIR_WEATHER | dict(ts=local_midnight + timedelta(hours=offset))
            for offset in hour_offsets
        ],
    )
    locations_df = locations(spark, dict(city="A", tz="Asia/Tashkent"))
    rows = records(
        forecast.hourly_inputs(
            features_df, locations_df, local_midnight + timedelta(minutes=30)
        ),
        "ts",
    )
    actual = [(row["day_name"], row["local_time"], row["horizon"]) for row in rows]
    assert actual == [
        ("Wednesday", "00:00", 1),
        ("Thursday", "00:00", 1),
        ("Friday", "00:00", 2),
        ("Saturday", "23:00", 3),
    ]


def test_hourly_inputs_drop_invalid_weather_but_keep_zero_temperature(spark):
    weather = [
        (0.0, 50.0),
        (-10.0, 50.0),
        (-10.1, 50.0),
        (None, 50.0),
        (5.0, 0.0),
        (5.0, None),
    ]
    features_df = make_feature_df(
        spark,
        [
            dict(temperature_max=temperature, humidity=humidity)
            for temperature, humidity in weather
        ],
    )
    assert values(
        forecast.hourly_inputs(features_df, locations(spark, dict(city="A")), hour(0)),
        "temperature_max",
        "ts",
    ) == [0, -10]


def test_one_day_model_fallback_applies_to_hourly_but_not_three_day_forecast(spark):
    features_df = make_feature_df(
        spark,
        [
            FAIR_WEATHER | dict(ts=hour(24 * day), pm10=pm10)
            for day, pm10 in ((1, 100.0), (2, 400.0), (3, 100.0))
        ],
    )
    models_df = make_pm10_identity_models(spark, ("A", 1), ("A", 3))
    locations_df = locations(spark, dict(city="A", calibrate=False))
    hourly_rows = records(
        forecast.hourly_forecast(features_df, models_df, locations_df, hour(0)), "ts"
    )
    assert [(row["model_id"], row["aqi_predicted"]) for row in hourly_rows] == [
        (0, 250),
        (0, 100),
        (1, 250),
    ]
    assert values(
        forecast.three_day_forecast(features_df, models_df, locations_df),
        "forecast_aqi",
        "horizon",
    ) == [100, None, 100]


def test_publish_documents_writes_nested_json_and_logs_alerts_once_per_run(
    spark, service
):
    locations_df = locations(spark, dict(city="A"), dict(city="B"))
    forecast_df = forecast.three_day_forecast(
        make_feature_df(spark, [dict(pm10=202.5)]),
        make_pm10_identity_models(spark, ("A", 2)),
        locations_df,
    )
    for as_of in (hour(0), hour(0), hour(1)):
        publishing.publish_documents(
            forecast_df,
            locations_df,
            service.path("forecasts"),
            service.alert_log,
            as_of,
        )

    latest_dir = max(Path(service.path("forecasts")).iterdir())
    lines = sorted(
        line
        for path in latest_dir.glob("*.json")
        for line in path.read_text().splitlines()
    )
    assert [json.loads(line) for line in lines] == [
        {
            "city": "A",
            "forecast": {"day_1": None, "day_2": 202.5, "day_3": None},
            "alerts": [{"day": 2, "aqi": 202.5, "level": "hazardous"}],
            "model_metrics": {"day_2": {"model": "Ridge", "rmse": 2.0}},
        },
        {"city": "B", "error": forecast.NO_DATA_MESSAGE},
    ]
    logged_alerts = [
        (row["forecast_date"], row["message"], row["created_at"])
        for row in records(service.alert_log.read(), "created_at")
    ]
    assert logged_alerts == [
        ("Day +2", "Hazardous AQI 202", hour(0)),
        ("Day +2", "Hazardous AQI 202", hour(1)),
    ]


def test_csv_report_round_trips_special_city_names_and_is_replaced_on_rerun(
    spark, service
):
    city_names = sorted(
        [
            "",
            " padded ",
            'Érle, "Old Town"',
            "雾岚",
            "two\nlines",
            "back\\slash\\",
            "#hash",
            "city",
            "null",
        ]
    )
    features_df = make_feature_df(
        spark,
        [
            FAIR_WEATHER | dict(city=name, ts=hour(offset), pm10=0.1 + 0.2)
            for name in city_names
            for offset in (1, 0)
        ],
    )
    locations_df = locations(
        spark, *(dict(city=name, calibrate=False) for name in city_names)
    )
    hourly_df = forecast.hourly_forecast(
        features_df,
        make_pm10_identity_models(spark, ("city", 1)),
        locations_df,
        hour(0),
    )

    publishing.publish_report(hourly_df.limit(3), service.path("report"))
    report_rows = records(
        publishing.publish_report(hourly_df, service.path("report")), "city", "line_no"
    )
    assert [(row["city"], row["local_time"]) for row in report_rows] == [
        (name, time) for name in city_names for time in ("00:00", "01:00")
    ]
    assert {
        (row["aqi"], row["category"], row["advice_level"]) for row in report_rows
    } == {(0.1 + 0.2, "Good", 1), (None, "N/A", None)}
    csv_rows = read_csv_rows(service.path("report"))
    assert sorted(csv_row["city"] for csv_row in csv_rows[::2]) == city_names
    assert [csv_row["line_no"] for csv_row in csv_rows] == ["1", "2"] * len(city_names)


def test_explore_writes_all_four_reports(spark, toy_dir, service):
    summary_rows = records(
        analysis.explore(Tables(spark, toy_dir).feature_store, service.home),
        "city",
        "feature",
    )
    csv_rows = read_csv_rows(service.path("summary"))
    assert [(csv_row["city"], csv_row["feature"]) for csv_row in csv_rows] == [
        (row["city"], row["feature"]) for row in summary_rows
    ]
    for csv_row, row in zip(csv_rows, summary_rows):
        assert (csv_row["mean_value"] == "") == (row["mean_value"] is None)
        assert len(csv_row["mean_value"].partition(".")[2]) <= 2

    ranks = [
        int(csv_row["strength_rank"])
        for csv_row in read_csv_rows(service.path("correlations"))
    ]
    assert ranks == list(range(1, 19)) * (len(summary_rows) // 19)
    histogram_df = spark.read.parquet(service.path("histogram")).drop("edition")
    assert_same_rows(
        histogram_df, run_reference_sql(analysis_sql.AQI_HISTOGRAM, toy_dir)
    )
    series_df = reports.read(
        spark,
        service.path("series"),
        "parquet",
        "city STRING, ts TIMESTAMP, us_aqi DOUBLE",
    )
    assert_same_rows(
        series_df,
        run_reference_sql(analysis_sql.AQI_TIME_SERIES, toy_dir).drop_columns(
            "point_no"
        ),
    )


def test_diagnose_writes_distribution_and_leakage_reports(spark, toy_dir, service):
    tables = Tables(spark, toy_dir)
    analysis.diagnose(tables.feature_store, tables.locations, service.home)
    for name, sql in (
        ("distribution", analysis_sql.DISTRIBUTION_PROFILE),
        ("leakage", analysis_sql.LEAKAGE_AUDIT),
    ):
        assert_same_rows(
            spark.read.parquet(service.path(name)).drop("edition"),
            run_reference_sql(sql, toy_dir),
        )


def test_replay_matches_point_in_time_forecasts(spark, toy_dir):
    replay_pdf = to_sorted_pandas(forecasts.forecast_replay(spark, toy_dir))
    assert replay_pdf.issued_at.nunique() > 1
    for issued_at in (
        SNAPSHOT_TIME - timedelta(days=days) for days in (0, 1, 2, 5, 30)
    ):
        as_of_ctes = f"""
            WITH feature_store AS (FROM '{toy_dir}/feature_store.parquet' WHERE written_at <= '{issued_at}'),
                 model_registry AS (FROM '{toy_dir}/model_registry.parquet' WHERE created_at <= '{issued_at}')"""
        expected_pdf = to_sorted_pandas(
            run_reference_sql(
                f"{as_of_ctes} FROM ({FORECAST_THREE_DAY}) WHERE forecast_aqi NOT NULL",
                toy_dir,
            )
        )
        actual_pdf = replay_pdf[replay_pdf.issued_at == issued_at].reset_index()[
            expected_pdf.columns
        ]
        pd.testing.assert_frame_equal(actual_pdf, expected_pdf)


def test_replay_actuals_use_final_readings_of_local_day(spark):
    readings = [
        (0, 0, 10.0),
        (15, 40, 999.0),
        (15, 99, 20.0),
        (38, 40, 40.0),
        (39, 40, 70.0),
        (45, 40, 500.0),
    ]
    features_df = make_feature_df(
        spark,
        [
            dict(
                ts=hour(event_hour),
                written_at=hour(write_hour),
                us_aqi=value,
                pm10=value,
            )
            for event_hour, write_hour, value in readings
        ],
    )
    models_df = make_pm10_identity_models(
        spark, ("A", 1), ("A", 2), ("A", 3)
    ).withColumn("created_at", lit(hour(20)))
    locations_df = locations(spark, dict(city="A", tz="Asia/Tokyo"))
    replay_df = standing.replay_forecasts(
        features_df, models_df, locations_df, hour(20), hour(44), with_linear_prediction
    )
    first_day_rows = records(replay_df.where(col("issued_at") == hour(20)), "horizon")
    actual = [
        (row["raw_aqi"], row["target_date"].day, row["n_actual"], row["actual_aqi"])
        for row in first_day_rows
    ]
    assert actual == [(10, 3, 1, 70), (10, 4, 0, None), (10, 5, 0, None)]
    assert values(replay_df.where(col("issued_at") == hour(44)), "raw_aqi") == [500] * 3
