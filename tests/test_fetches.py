"""Test record provider fetches and missing date detection against hand-computed values."""

from datetime import date

import pytest

from hazecast.plans import ingest
from hazecast.schemas import DAILY_WEATHER_FIELDS
from tests import toy_snapshot
from tests.support import hour, records

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def make_reading(hour_offset: int | None, pm2_5: float) -> dict:
    return dict(
        dt=hour_offset and int(hour(hour_offset).timestamp()),
        main=dict(aqi=2),
        components=dict(pm2_5=pm2_5),
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    forecast_steps = [
        dict(main=dict(temp=4.0, temp_max=99.0, humidity=40.0), wind=dict(speed=1.0)),
        dict(main=dict(temp=-2.0, humidity=70.0), wind=dict(speed=None)),
    ]
    current_weather = dict(
        main=dict(temp=3.0, temp_max=0.0, humidity=0.0, pressure=1000.0),
        wind=dict(speed=5.0),
    )
    air = dict(
        air_now=[make_reading(1, 9.0)],
        air_forecast=[
            make_reading(1, 10.0),
            make_reading(None, 11.0),
            make_reading(2, 12.0),
        ],
    )
    fetches = [
        dict(fetch_date=FIRST, fetched_at=hour(9), weather_now=current_weather) | air,
        dict(fetch_date=FIRST, fetched_at=hour(8)),
        dict(fetch_date=SECOND, fetched_at=hour(30)),
        dict(
            fetch_date=SECOND,
            fetched_at=hour(31),
            weather_now=current_weather,
            http_status=500,
        )
        | air,
    ]
    files = [
        ("A", "raw_2024-03-01.json"),
        ("A", "raw_2024-03-02.json.tmp"),
        ("a", "raw_2024-03-03.json"),
    ]
    defaults = dict(city="A", http_status=200, weather_forecast=forecast_steps)
    tables = dict(
        locations=[dict(city="A", tz="Asia/Kolkata")],
        record_fetches=[
            defaults | dict(fetch_id=i) | fetch for i, fetch in enumerate(fetches)
        ],
        raw_payloads=[
            dict(payload_id=i, city=city, file_name=name)
            for i, (city, name) in enumerate(files)
        ],
    )
    return toy_snapshot.write(tmp_path_factory.mktemp("fetches"), tables)


def columns(df, *column_names: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in records(df.select(*column_names), column_names[0])
    ]


def test_union_orders_current_reading_first_and_skips_null_timestamps(spark, folder):
    assert columns(
        ingest.union_current_forecast(spark, folder),
        "seq",
        "origin",
        "ts",
        "datetime_iso",
        "pm2_5",
    ) == [
        (0, "current", hour(1), "2024-03-01T06:30:00+05:30", 9),
        (1, "forecast", hour(1), "2024-03-01T06:30:00+05:30", 10),
        (2, "forecast", hour(2), "2024-03-01T07:30:00+05:30", 12),
    ]


def test_weather_summary_preserves_zeros_and_fills_nulls_from_forecast(spark, folder):
    column_names = (
        "fetch_id",
        "temp_max",
        "temp_min",
        "humidity",
        "pressure",
        "wind_speed",
    )
    assert columns(ingest.weather_summary(spark, folder), *column_names) == [
        (0, 0, 3, 0, 1000, 5),
        (1, 4, -2, 55, None, 1),
        (2, 4, -2, 55, None, 1),
    ]


def test_harmonize_weather_uses_latest_successful_fetch_and_fills_only_temperatures(
    spark, folder
):
    column_names = ("fetch_date", "fetch_id", *DAILY_WEATHER_FIELDS.values())
    assert columns(ingest.harmonize_weather(spark, folder), *column_names) == [
        (FIRST, 0, 0, 3, 0, 0, 5),
        (SECOND, 2, 4, -2, 0, None, None),
    ]


def test_missing_dates_ignores_temp_files_and_other_cities(spark, folder):
    missing_df = ingest.missing_dates(spark, folder, FIRST, THIRD)
    assert columns(missing_df, "missing_date", "city") == [(SECOND, "A"), (THIRD, "A")]
