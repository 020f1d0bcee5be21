"""Example-based tests for the column expressions."""

import math
import statistics
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, struct

from hazecast.functions import aqi, calibration, clock, numbers
from tests.support import records, table


def evaluate(spark, types: str, build_expr, cases: dict) -> dict:
    """Apply an expression to each key of `cases`, a value or a tuple of values of the given types."""
    names = [f"x{i}" for i in range(len(types.split()))]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(names, types.split()))
    rows = [
        dict(zip(names, case if isinstance(case, tuple) else (case,)), at=i)
        for i, case in enumerate(cases)
    ]
    expr = build_expr(*map(col, names))
    result = (
        struct(*(value.alias(name) for name, value in expr.items()))
        if isinstance(expr, dict)
        else expr
    )
    actual = records(
        table(spark, f"at INT, {schema}", rows)
        .repartition(1)
        .select("at", result.alias("y")),
        "at",
    )
    return {
        case: tuple(row["y"].values()) if isinstance(expr, dict) else row["y"]
        for case, row in zip(cases, actual)
    }


def test_pm25_is_interpolated_within_its_band(spark):
    cases = {
        0: 0,
        9.0: 50,
        9.1: 51,
        12: 56.4,
        35.4: 100,
        55.4: 150,
        96.16: 179.5,
        425.4: 500,
        600: 500,
        0.027: 0.2,
    }
    cases |= {-1.0: None, math.nan: None, None: None, 9.05: 0, 35.45: 0}
    assert evaluate(spark, "DOUBLE", aqi.pm25_aqi, cases) == cases


def test_truncation_closes_gaps_between_bands(spark):
    cases = {9.05: 50, 35.45: 100, 35.5: 101, 1e300: 500, -0.01: None, None: None}
    assert (
        evaluate(spark, "DOUBLE", lambda pm: aqi.pm25_aqi(pm, truncate=True), cases)
        == cases
    )
    gap_cases = {9.05: True, 9.0: False, 500: False, -1: False, None: False}
    assert evaluate(spark, "DOUBLE", aqi.between_bands, gap_cases) == gap_cases


def test_unified_aqi_falls_back_to_index_only_when_pm25_is_missing_or_invalid(spark):
    cases = {
        (9.0, 5): 50,
        (None, 3): 150,
        (-1.0, 2): 100,
        (35.45, 3): 0,
        (None, None): None,
    }
    assert evaluate(spark, "DOUBLE DOUBLE", aqi.unified_aqi, cases) == cases


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            calibration.sqrt_calibrated,
            {
                40: 40,
                144: 144,
                150: 139.2,
                179.5: 157.0646,
                500: 273.0239,
                0: 0,
                1e6: 500,
            },
        ),
        (
            calibration.damped_calibrated,
            {179.5: 108.525, 50: 50, 150: 104.1, 40: 68, 48: 48, 124: 124, 125: 100.35},
        ),
    ],
)
def test_calibration_shrinks_toward_reference_level(spark, rule, cases):
    cases = cases | {None: None}
    assert evaluate(
        spark, "DOUBLE", lambda value: rule(value, lit(96.0)), cases
    ) == pytest.approx(cases, abs=1e-4)
    uncalibrated = evaluate(
        spark, "DOUBLE", lambda value: rule(value, lit(None).cast("double")), cases
    )
    assert uncalibrated == {value: value for value in cases}


def test_forecast_is_blended_only_when_current_value_exists(spark):
    cases = {(96, 40): 79.2, (150, 150): 139.2, (None, 300): 300, (96, None): None}
    actual = evaluate(
        spark,
        "DOUBLE DOUBLE",
        lambda *cols: calibration.blend_forecast(*cols, lit(96.0)),
        cases,
    )
    assert actual == pytest.approx(cases)


def test_health_labels_use_city_aqi_scale(spark):
    cases = {
        (50, False): ("Good", "#00e400", 1),
        (50.1, False): ("Moderate", "#ffff00", 2),
        (150, False): ("Unhealthy (sensitive)", "#ff7e00", 3),
        (200, False): ("Unhealthy", "#ff0000", 4),
        (200.1, False): ("Hazardous", "#7e0023", 5),
        (2.5, True): ("Fair", "#ffff00", 1),
        (3.5, True): ("Poor", "#ff0000", 1),
        (10, True): ("Very Poor", "#7e0023", 1),
        (11, True): ("Good", "#00e400", 1),
        (-1e300, True): ("Good", "#00e400", 1),
        (None, True): ("N/A", "gray", None),
        (None, False): ("N/A", "gray", None),
    }
    assert evaluate(spark, "DOUBLE BOOLEAN", aqi.health_labels, cases) == cases


def test_health_advice_is_distinct_per_level(spark):
    advice = evaluate(
        spark,
        "DOUBLE",
        aqi.health_advice,
        dict.fromkeys((50, 100, 150, 200, 201, None)),
    )
    assert len(set(advice.values())) == 6
    assert advice[None] == "N/A"


def test_alert_thresholds_are_inclusive(spark):
    cases = {
        (149.9, False): None,
        (150, False): "unhealthy",
        (200, False): "hazardous",
        (None, False): None,
    }
    cases |= {(3.9, True): None, (4, True): "unhealthy", (5, True): "hazardous"}
    assert evaluate(spark, "DOUBLE BOOLEAN", aqi.alert_level, cases) == cases


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    cases = {"12": 12, " -1.5 ": -1.5, ".5": 0.5, "1e2": 100}
    cases |= dict.fromkeys(
        ("", "n/a", "NaN", "Infinity", "1e999", "1d", "0x1p3", "true", "1,5", "١", None)
    )
    assert evaluate(spark, "STRING", numbers.parse_number, cases) == cases


def test_median_of_three_ignores_nulls(spark):
    triples = product((None, 1.0, 2.0, 7.0), repeat=3)
    cases = {
        triple: statistics.median(filter(None, triple)) if any(triple) else None
        for triple in triples
    }
    assert (
        evaluate(spark, "DOUBLE DOUBLE DOUBLE", numbers.median_of_three, cases) == cases
    )


def test_parse_instant_normalizes_valid_formats_and_rejects_invalid_input(spark):
    valid = (
        "2024-03-10T02:30",
        "2024-03-10 02:30:00",
        "2024-03-10T02:30Z",
        "2024-03-10T08:15+05:45",
        "2024-03-09T08:30:00-18:00",
    )
    invalid = (
        "2024-02-30T10:00",
        "2024-03-10T24:00",
        "2024-03-10T02:30:60",
        "2024-03-10t02:30",
        "2024-03-10T02:30z",
    )
    invalid += (
        "2024-03-10",
        " 2024-03-10T02:30",
        "2024-03-10T02:30\n",
        "2024-03-10T02:30+18:01",
        "2024-03-10T02:30:00.5",
    )
    invalid += ("0000-01-01T00:00", "２０２４-03-10T02:30", "1710037800", "", None)
    cases = dict.fromkeys(
        valid, datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    ) | dict.fromkeys(invalid)
    assert evaluate(spark, "STRING", clock.parse_instant, cases) == cases


def test_non_iana_time_zones_fall_back_to_utc(spark):
    cases = {
        name: name
        for name in (
            "Asia/Kathmandu",
            "America/Port-au-Prince",
            "Etc/GMT+5",
            "CET",
            "Japan",
            "UTC",
        )
    }
    cases |= dict.fromkeys(
        (
            "Local/Unset",
            "asia/kolkata",
            "Asia/Kolkata ",
            "+05:00",
            "UTC+5",
            "PST",
            "",
            None,
        ),
        "UTC",
    )
    assert evaluate(spark, "STRING", clock.zone_or_utc, cases) == cases


def test_local_times_handle_dst_transitions(spark):
    before = datetime(2024, 3, 31, 0, 59, tzinfo=UTC)
    after = datetime(2024, 3, 31, 1, tzinfo=UTC)
    cases = {
        (before, "Europe/Berlin"): "2024-03-31T01:59:00+01:00",
        (after, "Europe/Berlin"): "2024-03-31T03:00:00+02:00",
        (after, "America/St_Johns"): "2024-03-30T22:30:00-02:30",
        (after, "UTC"): "2024-03-31T01:00:00+00:00",
    }
    assert evaluate(spark, "TIMESTAMP STRING", clock.iso_with_offset, cases) == cases


def test_calendar_columns_use_local_time(spark):
    sunday_night = datetime(2024, 3, 31, 18, 15, tzinfo=UTC)
    cases = {
        (sunday_night, "UTC"): (date(2024, 3, 31), 18, 6, 3, 1),
        (sunday_night, "Asia/Kathmandu"): (date(2024, 4, 1), 0, 0, 4, 0),
        (datetime(1969, 12, 31, 23, 30, tzinfo=UTC), "UTC"): (
            date(1969, 12, 31),
            23,
            2,
            12,
            0,
        ),
        (None, "UTC"): (None,) * 5,
    }
    assert evaluate(spark, "TIMESTAMP STRING", clock.calendar_columns, cases) == cases
