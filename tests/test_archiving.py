"""Test archiving of provider responses, including failover and refetches."""

import json
from datetime import date

from hazecast import schemas
from hazecast.jobs.archiving import archive_fetches
from tests.support import hour, locations, records, table, values

DAY = date(2024, 3, 1)


def make_columnar_fetch(fetch_id: int, city: str, us_aqi: float, **overrides) -> dict:
    air = dict(time=["2024-03-01T00:00"], us_aqi=[us_aqi])
    weather = dict(time=[str(DAY)], temperature_2m_max=[11.0])
    defaults = dict(
        fetch_id=fetch_id,
        city=city,
        fetch_date=DAY,
        fetched_at=hour(fetch_id),
        http_status=200,
    )
    return defaults | dict(air=air, weather=weather) | overrides


def make_record_fetch(fetch_id: int, city: str) -> dict:
    reading = dict(
        dt=int(hour(0).timestamp()), main=dict(aqi=2), components=dict(pm2_5=9.0)
    )
    defaults = dict(
        fetch_id=fetch_id,
        city=city,
        fetch_date=DAY,
        fetched_at=hour(fetch_id),
        http_status=200,
    )
    return defaults | dict(
        air_now=[reading], weather_now=dict(main=dict(temp=5.0, temp_max=0.0))
    )


def test_archived_payloads_fail_over_and_can_be_loaded(spark, service):
    locations_df = locations(
        spark,
        dict(city="both"),
        dict(city="prefers records", prefer_columnar=False, tz="Asia/Kolkata"),
    )
    columnar_rows = [
        make_columnar_fetch(i, city, 70.0)
        for i, city in enumerate(("both", "prefers records", "columnar only"))
    ]
    columnar_rows += [
        make_columnar_fetch(3, "failed over", 70.0, http_status=None),
        make_columnar_fetch(4, "neither", 70.0, http_status=500),
    ]
    record_rows = [
        make_record_fetch(i, city)
        for i, city in enumerate(("both", "prefers records", "failed over"))
    ]

    fetches = table(spark, schemas.COLUMNAR_FETCHES, columnar_rows), table(
        spark, schemas.RECORD_FETCHES, record_rows
    )
    report_df = archive_fetches(*fetches, locations_df, service.archive)
    assert {
        row["city"]: (row["air_provider"], row["weather_provider"])
        for row in records(report_df)
    } == {
        "both": ("columnar", "record"),
        "prefers records": ("record", "record"),
        "columnar only": ("columnar", "columnar"),
        "failed over": ("record", "record"),
        "neither": (None, None),
    }

    loaded_df = (
        service.loader(locations_df)
        .load_day(service.archive.deliveries(), DAY, save=False)
        .rows
    )
    assert {
        row["city"]: (row["ts"], row["us_aqi"], row["temperature_max"])
        for row in records(loaded_df)
    } == {
        "both": (hour(0), 70, 0),
        "prefers records": (hour(0), 50, 0),
        "columnar only": (hour(0), 70, 11),
        "failed over": (hour(0), 50, 0),
    }


def test_refetch_overwrites_only_matching_city_and_date(spark, service):
    other_day = make_columnar_fetch(2, "A", 3.0, fetch_date=date(2024, 3, 2))
    for batch in (
        [make_columnar_fetch(0, "A", 1.0), make_columnar_fetch(1, "B", 2.0), other_day],
        [make_columnar_fetch(3, "A", 4.0)],
    ):
        fetches = table(spark, schemas.COLUMNAR_FETCHES, batch), table(
            spark, schemas.RECORD_FETCHES, []
        )
        archive_fetches(*fetches, locations(spark), service.archive)

    bodies = values(service.archive.deliveries(), "body", "city", "fetch_date")
    assert [json.loads(body)["air_quality"]["hourly"]["us_aqi"] for body in bodies] == [
        [4],
        [3],
        [2],
    ]
