"""Tests for payload parsing and validation. All bodies, including the corrupt ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

from hazecast.operators import payloads
from hazecast.operators.deliveries import deduplicate_deliveries
from tests.support import deliveries, locations, records, values

COLUMNAR_BODY = {
    "weather": {
        "daily": {
            "time": ["2024-01-05"],
            "temperature_2m_max": [27.0],
            "relative_humidity_2m_mean": [55],
        }
    },
    "air_quality": {
        "hourly": {
            "time": [
                "2024-01-05T22:00",
                "2024-01-05T23:00",
                "2024-01-06T00:00",
                "2024-01-06T01:00",
            ],
            "us_aqi": [100, None, "150", 600],
            "pm2_5": [30.0, 40.0],
        }
    },
}

RECORD_BODY = {
    "source": "openweather",
    "weather": {"temp_max": 25.0, "humidity": 60},
    "air_quality": {
        "hourly": [
            {"datetime_iso": "2024-01-06T05:00:00+05:00", "aqi": 1, "pm2_5": 9.0},
            {"datetime_iso": "2024-01-06T05:00:00+05:00", "aqi": 2, "pm2_5": 35.4},
            {"datetime_iso": "junk", "timestamp": "2024-01-06T09:00", "aqi": 5},
            {"datetime_iso": "", "timestamp": "2024-01-06T06:00:00+05:00", "aqi": 3},
        ]
    },
}


def features(spark, body: dict, *columns: str) -> list[tuple]:
    deduped_df = deduplicate_deliveries(
        deliveries(spark, dict(body=body)),
        locations(spark, dict(city="A", tz="Asia/Tashkent")),
    )
    features_df = payloads.feature_rows(
        payloads.hourly_rows(payloads.parse_payloads(deduped_df))
    )
    return [
        tuple(row[column] for column in columns) for row in records(features_df, "ts")
    ]


def test_columnar_payload_is_padded_imputed_and_clipped(spark):
    columns = (
        "day_of_week",
        "is_weekend",
        "temperature_max",
        "humidity",
        "pm2_5",
        "us_aqi",
        "aqi_change_rate",
        "ozone",
    )
    assert features(spark, COLUMNAR_BODY, *columns) == [
        (4, 0, 27, 55, 30, 100, 1.75, None),
        (4, 0, 27, 55, 40, 150, 1.75, None),
        (5, 1, 27, 55, 35, 150, 0.5, None),
        (5, 1, 27, 55, 35, 500, 3.0, None),
    ]


def test_record_payload_change_rate_is_computed_before_deduplication(spark):
    assert features(
        spark,
        RECORD_BODY,
        "ts",
        "hour_of_day",
        "pm2_5",
        "aqi",
        "us_aqi",
        "aqi_change_rate",
        "humidity",
    ) == [
        (datetime(2024, 1, 6, 0, tzinfo=UTC), 5, 9, 1, 50, 0.5, 60),
        (datetime(2024, 1, 6, 1, tzinfo=UTC), 6, 9, 3, 150, 0.5, 60),
    ]


def test_validation_classifies_payloads_as_ok_empty_or_corrupt(spark):
    one_hour = '"air_quality": {"hourly": {"time": ["2024-01-05T22:00"], "us_aqi": {"not": "a list"}}}'
    two_records = '"air_quality": {"hourly": [1, {"timestamp": "2024-01-05T22:00"}]}'
    corrupt_bodies = (
        None,
        "",
        "   ",
        "null",
        "7",
        "[{}]",
        "<html/>",
        '{"a": 1',
        "{'a': 1}",
        "{} {}",
        "{}, {}",
        "{}]",
        "{}, 1]",
    )
    expected = dict.fromkeys(corrupt_bodies, (None, "corrupt", None, None)) | {
        " {}\n": ("columnar", "empty", 0, 0),
        f'{{"air_quality": null, {one_hour}}}': ("columnar", "ok", 1, 0),
        f"{{{one_hour}}}": ("columnar", "ok", 1, 0),
        f'{{"weather": "n/a", "Source": "openweather", {one_hour}}}': (
            "columnar",
            "ok",
            1,
            0,
        ),
        f'{{"source": "openweather", {one_hour}}}': ("record", "empty", 0, 0),
        '{"air_quality": {"hourly": {"time": "[\\"2024-01-05T22:00\\"]"}}}': (
            "columnar",
            "empty",
            0,
            0,
        ),
        '{"air_quality": {"hourly": {"time": [null, 5, "soon"]}}}': (
            "columnar",
            "empty",
            3,
            3,
        ),
        f'{{"source": "openweather", {two_records}}}': ("record", "ok", 2, 1),
    }
    validated = records(
        payloads.screen(deliveries(spark, *(dict(body=body) for body in expected))),
        "payload_id",
    )
    actual = [
        (row["shape"], row["verdict"], row["n_entries"], row["n_bad_times"])
        for row in validated
    ]
    assert dict(zip(expected, actual)) == expected
    assert all((row["reason"] is None) == (row["verdict"] == "ok") for row in validated)


def test_weather_uses_first_matching_date_or_falls_back_to_first_day(spark):
    daily = {
        "time": ["bad", "2024-01-05", "2024-01-05", "2024-01-06"],
        "temperature_2m_max": [1, 2, 3, None],
    }
    hourly = {
        "time": ["2024-01-05T23:00", "2024-01-05T23:00-01:00", "2024-01-09T00:00"]
    }
    bodies = [
        dict(weather=dict(daily=days), air_quality=dict(hourly=hourly))
        for days in (daily, {})
    ]
    hourly_df = payloads.hourly_rows(
        payloads.parse_payloads(
            deliveries(spark, *(dict(body=body) for body in bodies))
        )
    )
    assert values(hourly_df, "weather_from", "payload_id", "seq") == [
        "date",
        "date",
        "first",
        "none",
        "none",
        "none",
    ]
    assert values(hourly_df, "temperature_max", "payload_id", "seq") == [
        2,
        None,
        1,
        None,
        None,
        None,
    ]


def test_corruption_detection_matches_python_json_parser_on_fuzzed_bodies(spark):
    def is_json_object(body: str) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    rng, bodies = random.Random(0), []
    fuzz_tokens = (
        "",
        *'{}[]",:\\ -0e.\n\x00雾',
        "1e999",
        "9" * 60,
        '"\\ud800"',
        "null",
        "[" * 50,
        "/* */",
    )
    for _ in range(3000):
        text = json.dumps(rng.choice((COLUMNAR_BODY, RECORD_BODY)))
        offset = rng.randrange(len(text) + 1)
        bodies.append(
            text[:offset]
            + rng.choice(fuzz_tokens)
            + text[offset + rng.choice((0, 1, 4, 20)) :]
        )

    validated_df = payloads.screen(
        deduplicate_deliveries(
            deliveries(spark, *(dict(body=b) for b in bodies)), locations(spark)
        )
    )
    verdicts = values(
        validated_df.select("payload_id", "verdict"), "verdict", "payload_id"
    )
    assert [
        body
        for body, verdict in zip(bodies, verdicts)
        if (verdict == "corrupt") == is_json_object(body)
    ] == []
    ids_with_features = set(
        values(payloads.feature_rows(payloads.hourly_rows(validated_df)), "payload_id")
    )
    assert ids_with_features == {
        payload_id for payload_id, verdict in enumerate(verdicts) if verdict == "ok"
    }
