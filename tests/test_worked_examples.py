"""Plans against figures worked out by hand on one tiny snapshot, independently of any SQL."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from hazecast.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from tests import toy_snapshot
from tests.support import START, all_plans, hour, records

# "Ramp" has 200 hourly rows whose AQI and PM10 are the hour's number. "Soon" has rows around the snapshot's time.
RAMP_VARIANCE = (153**2 - 1) / 12
READINGS_BY_HOUR_OFFSET = {
    -5: (40.0, 10.0),
    1: (50.0, 60.0),
    5: (60.0, 80.0),
    6: (None, 200.0),
    30: (90.0, 100.0),
}


def hours_after_snapshot(hours: float) -> datetime:
    return SNAPSHOT_TIME + timedelta(hours=hours)


def feature_store() -> list[dict]:
    rows = [
        dict(city="Ramp", ts=hour(at), us_aqi=at, pm10=at, ozone=at if at < 5 else None)
        for at in range(200)
    ]
    rows += [
        dict(
            city="Ramp", ts=hour(199), us_aqi=999, written_at=START - timedelta(days=1)
        )
    ]
    rows += [
        dict(city=f"{n} rows", ts=hour(at), us_aqi=70)
        for n in (9, 99, 100, 1001)
        for at in range(n)
    ]
    weather = dict(temperature_max=0, humidity=50, pm2_5=9.0)
    rows += [
        dict(city="Soon", ts=hours_after_snapshot(at), us_aqi=aqi, pm10=pm10) | weather
        for at, (aqi, pm10) in READINGS_BY_HOUR_OFFSET.items()
    ]
    rows += [
        dict(city="Unread", ts=hours_after_snapshot(2), pm10=30) | weather,
        dict(city="Unlisted", ts=hour(0), us_aqi=196, aqi=4),
    ]
    return [dict(row_id=at, written_at=START) | row for at, row in enumerate(rows)]


def model_registry() -> list[dict]:
    def model(city: str, horizon: int | None, **entry) -> dict:
        linear = dict(
            feature_names=["pm10"],
            weights=[1.0],
            intercept=0.0,
            metrics=dict(model="Ridge", rmse=3.0),
        )
        return (
            dict(
                city=city,
                horizon=horizon,
                promoted=True,
                created_at=hours_after_snapshot(-20),
            )
            | linear
            | entry
        )

    rivals = [dict(model="ridge", rmse=4.0), None, dict(model="Ridge", rmse=3.0)]
    entries = [
        model("Ramp", 2),
        model("Ramp", None),
        model(
            "Ramp",
            1,
            feature_names=["pm10", "ozone", "PM10"],
            weights=[1.0, 0.0, 7.0],
            intercept=37.5,
        ),
        model("Ramp", 1, promoted=False, created_at=None),
        model("Ramp", 3, weights=[math.nan], all_models_comparison=rivals),
        model("Soon", 1, created_at=hours_after_snapshot(-20.5)),
        model("Unread", 1, created_at=None),
    ]
    return [entry | dict(model_id=at) for at, entry in enumerate(entries)]


def hourly_readings() -> list[dict]:
    batches = [
        (0, 1, 500),
        (1, 1, 5),
        (1, 1, 15),
        (1, 1, None),
        (1, 2, 20),
        (1, 4, -40),
        (1, 4, 120),
    ]
    usual = dict(city="A", provider="columnar")
    rows = [
        usual
        | dict(
            batch_id=batch,
            seq=at,
            fetched_at=hour(batch),
            time_text=f"2024-03-0{day}T00:00",
            us_aqi=value,
        )
        for at, (batch, day, value) in enumerate(batches)
    ]
    return [*rows, rows[1]]


def feature_updates() -> list[dict]:
    changes = [
        (1, 0, 0.0),
        (1, 0, 5.0),
        (1, 480, None),
        (2, 480, math.nan),
        (2, 0, 0.0),
    ]
    usual = dict(city="Ramp", supplied=["us_aqi"])
    return [
        usual
        | dict(
            update_id=at, load_id=load, ts=hour(when), fetched_at=hour(at), us_aqi=value
        )
        for at, (load, when, value) in enumerate(changes)
    ]


def raw_payloads() -> list[dict]:
    def refresh(fetched: int, aqi_by_hour: dict[int, int]) -> dict:
        hourly = dict(
            time=[f"2024-03-01T{at:02}:00" for at in aqi_by_hour],
            us_aqi=list(aqi_by_hour.values()),
        )
        return dict(
            file_name="range_x.json",
            fetched_at=hour(fetched),
            body=dict(air_quality=dict(hourly=hourly)),
        )

    step = dict(
        dt_txt="2024-03-29 21:00:00",
        main=dict(temp_max=0, temp_min=-2, humidity=80),
        wind=dict(speed=3),
    )
    payloads = [
        refresh(-5, {8: 10, 9: 20}),
        refresh(-1, {9: 30, 10: 50}),
        refresh(-3, {8: 60, 9: 61, 11: 80}),
        refresh(0, {}),
        dict(
            file_name="raw_x.json",
            fetched_at=START,
            body=dict(source="openweather", forecast_list=[step]),
        ),
    ]
    return [
        row | dict(payload_id=at, city="9 rows", body=json.dumps(row["body"]))
        for at, row in enumerate(payloads)
    ]


def make_tables() -> dict[str, list[dict]]:
    cities = ["Ramp", "Soon", "Unread", "Empty", "9 rows", "99 rows", "100 rows"]
    settings = dict(
        reference_aqi=96.0, calibrate=False, scale_1_5=False, prefer_columnar=True
    )
    call = dict(fetch_date=SNAPSHOT_DAY, fetched_at=START, http_status=200)
    answers = {"99 rows": [50.0, None, 50.2], "100 rows": [50.0], "Soon": [95.0]}
    return {
        "locations": [
            settings | dict(city=city, tz="Asia/Tokyo" if city == "9 rows" else "UTC")
            for city in cities
        ],
        "columnar_fetches": [
            call | dict(fetch_id=at, city=city, air=dict(time=["any"], us_aqi=values))
            for at, (city, values) in enumerate(answers.items())
        ],
        **{
            make.__name__: make()
            for make in (
                feature_store,
                model_registry,
                hourly_readings,
                feature_updates,
            )
        },
        "raw_payloads": raw_payloads(),
    }


# Per plan: which rows to look at, the columns, and those rows' values in the order of the first columns.
# The hourly forecast of "Soon" is its PM10 of 60, 80, 200 and 100, smoothed to 70, 80, 100 and 150.
EXAMPLES = {
    "daily_mean_aqi": (
        "true",
        "day(row_date), batch_id, n_values, mean_aqi",
        [(1, 1, 2, 10), (2, 1, 1, 20), (4, 1, 2, 40)],
    ),
    "calendar_targets": (
        "seq IN (0, 1, 4)",
        "seq, target_aqi_d1, target_aqi_d2, target_aqi_d3",
        [(0, 20, None, 40), (1, 20, None, 40), (4, None, 40, None)],
    ),
    "forecast_weather_rows": (
        "true",
        "ts, row_date, hour_of_day, day_of_week, is_weekend, temperature_max, wind_speed",
        [(datetime(2024, 3, 29, 21, tzinfo=UTC), date(2024, 3, 30), 6, 5, 1, 0, 3)],
    ),
    "ingest_summary": (
        "true",
        "load_id, n_inserted, n_changed, n_unchanged, n_written, day(first_date), day(last_date)",
        [(1, 1, 1, 1, 2, 1, 21), (2, 0, 1, 1, 1, 1, 21)],
    ),
    "incremental_refresh": (
        "true",
        "payload_id, run_no, verdict, n_inserted, n_overwritten, n_outdated, n_standing, mean_aqi",
        [
            (0, 1, "ok", 1, 1, 0, 0, None),
            (1, 1, "ok", 1, 1, 0, 2, 40),
            (2, 2, "ok", 1, 1, 1, 2, 70),
            (3, 3, "empty", 0, 0, 0, 0, None),
        ],
    ),
    "latest_features": (
        "recency >= 1000 OR recency = 1 AND city IN ('Ramp', 'Unread')",
        "city, recency, ts, current_aqi",
        [
            ("1001 rows", 1000, hour(1), 70),
            ("Ramp", 1, hour(199), 199),
            ("Unread", 1, hours_after_snapshot(2), None),
        ],
    ),
    "data_sufficiency": (
        "city LIKE '% rows' OR city = 'Empty'",
        "n_rows, backfill_due, can_shift_targets, can_explore",
        [
            (0, True, False, False),
            (9, True, False, False),
            (99, True, True, True),
            (100, False, True, True),
        ],
    ),
    "model_staleness": (
        "city NOT LIKE '% rows'",
        "city, n_models, age_hours, training_due",
        [
            ("Empty", 0, None, True),
            ("Ramp", 5, 20, False),
            ("Soon", 1, 20.5, True),
            ("Unread", 1, None, True),
        ],
    ),
    "production_models": (
        "city = 'Ramp'",
        "model_id, int(production), int(usable), int(newest)",
        [(0, 0, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 0, 1, 0), (4, 1, 0, 1)],
    ),
    "model_leaderboard": (
        "city = 'Ramp'",
        "horizon, entry_no, candidate, rmse, selected",
        [
            (1, 1, "Ridge", 3, True),
            (3, 1, "ridge", 4, False),
            (3, 2, None, None, False),
            (3, 3, "Ridge", 3, True),
        ],
    ),
    "batch_scoring": (
        "city = 'Ramp' AND prediction BETWEEN 41 AND 43",
        "prediction, n_defaulted",
        [(41.5, 1), (42.5, 2)],
    ),
    "forecast_backtest": (
        "true",
        "n_rows, rmse, mae, r2, bias, persistence_rmse",
        [(153, 2, 2, 1 - 4 / RAMP_VARIANCE, 2, 35.5)],
    ),
    "shapley_importance": (
        "city = 'Ramp'",
        "feature_no, feature, importance",
        [(1, "pm10", 50), (2, "ozone", 0), (3, "PM10", 0)],
    ),
    "time_ordered_split": (
        "city = 'Ramp' AND horizon = 1 AND pm10 IN (4, 26, 27, 121, 122)",
        "pm10, split, label, ozone, humidity",
        [
            (4, "train", 39.5, 4, 0),
            (26, "train", 61.5, 2, 0),
            (27, "gap", 62.5, 2, 0),
            (121, "gap", 156.5, 2, 0),
            (122, "test", 157.5, 2, 0),
        ],
    ),
    "target_variance_check": (
        "city = 'Ramp' AND horizon = 1 OR city IN ('9 rows', '100 rows')",
        "n_rows, min_label, max_label, label_variance, no_variance",
        [
            (29, 70, 70, 0, True),
            (53, 70, 70, 0, True),
            (153, 35.5, 187.5, RAMP_VARIANCE, False),
        ],
    ),
    "current_conditions": (
        "city NOT LIKE '% rows'",
        "city, current_aqi, basis, category",
        [
            ("Ramp", 199, "Current Observed", "Unhealthy"),
            ("Soon", 90, "Current Observed", "Moderate"),
            ("Unread", 30, "Current Predicted", "Good"),
        ],
    ),
    "history_summary": (
        "city IN ('Soon', 'Unread', '9 rows')",
        "n_rows, mean_pm10, mean_aqi, peak_aqi, last_aqi, trend",
        [
            (1, 30, None, None, None, "Improving"),
            (5, 90, 60, 90, 90, "Worsening"),
            (9, None, 70, 70, 70, "Improving"),
        ],
    ),
    "daily_peak_forecast": (
        "city = 'Soon'",
        "days_ahead, day(local_date), n_hours, peak_aqi, category",
        [
            (1, 29, 2, 100, "Moderate"),
            (2, 30, 1, 150, "Unhealthy (sensitive)"),
            (3, 31, 0, None, "N/A"),
        ],
    ),
    "dashboard_snapshot": (
        "city IN ('Empty', 'Soon')",
        "city, current_aqi, peak_day_2, history_mean, outlook_mean, outlook_peak, outlook_category, lead_rmse",
        [
            ("Empty", None, None, None, None, None, "N/A", None),
            ("Soon", 90, 150, 60, 100, 150, "Moderate", 3),
        ],
    ),
    "observed_forecast_timeline": (
        "city = 'Soon'",
        "series, point_no, aqi",
        [
            *(
                ("Observed", at, aqi)
                for at, aqi in enumerate((40, 50, 60, None, 90), start=1)
            ),
            *(("Predicted", at, aqi) for at, aqi in enumerate((90, 70, 80, 100, 150))),
        ],
    ),
    "aqi_time_series": (
        "city = '9 rows' OR city = 'Ramp' AND point_no IN (1, 200, 201)",
        "point_no, ts, us_aqi",
        [(1, hour(0), 0), (200, hour(199), 199)],
    ),
    "aqi_histogram": (
        "city = 'Ramp' AND bin_no IN (0, 2, 29) OR city IN ('9 rows', '99 rows') AND n_values > 0",
        "bin_no, bin_low, n_values",
        [(0, 0, 7), (2, 199 / 15, 6), (15, 70, 99), (29, 199 * 29 / 30, 7)],
    ),
    "aqi_correlations": (
        "city = 'Ramp' AND strength_rank <= 3",
        "strength_rank, feature, n_pairs, correlation",
        [(1, "ozone", 5, 1), (2, "pm10", 200, 1), (3, "aqi", 0, None)],
    ),
    "distribution_profile": (
        "city = 'Soon' AND measure = 'us_aqi' OR city = 'Ramp' AND measure = 'target_aqi_d3' OR city = 'Unread'",
        "n_rows, n_valid, min_value, max_value, mean_value, median_value, std_value",
        [
            (5, 4, 40, 90, 60, 55, math.sqrt(1400 / 3)),
            (200, 105, 83.5, 187.5, 135.5, 135.5, None),
        ],
    ),
    "leakage_audit": (
        "suspect",
        "city, feature, n_rows, correlation",
        [("Ramp", "pm10", 153, 1)],
    ),
    "diagnostic_report": (
        "city IN ('Ramp', 'Soon', 'Unlisted')",
        "n_rows, n_valid_aqi, n_suspect_features, recomputed_aqi, calibrated_aqi, calibration_change, reference_gap",
        [
            (1, 1, 0, None, 111, -85, 15),
            (5, 4, 0, 50, 90, 0, 6),
            (200, 200, 1, None, 199, 0, 103),
        ],
    ),
    "reconcile_sources": (
        "provider_aqi IS NOT NULL OR city = 'Ramp'",
        "city, stored_gap, is_match, day1_aqi, day1_gap",
        [
            ("100 rows", 20, False, None, None),
            ("99 rows", 19.9, True, None, None),
            ("Ramp", None, None, 236.5, None),
            ("Soon", 5, True, 100, 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict:
    folder = toy_snapshot.write(tmp_path_factory.mktemp("worked"), make_tables())
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run(plan) -> list[tuple]:
        condition, columns, _ = EXAMPLES[plan.__name__]
        rows = plan(spark, folder).where(condition).selectExpr(*columns.split(", "))
        return [tuple(row.values()) for row in records(rows, *rows.columns[:2])]

    with ThreadPoolExecutor(6) as pool:
        return {
            plan.__name__: pool.submit(run, plan)
            for plan, _ in all_plans()
            if plan.__name__ in selected
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_worked_example(results, name):
    expected = [
        tuple(
            pytest.approx(value) if type(value) in (int, float) else value
            for value in row
        )
        for row in EXAMPLES[name][-1]
    ]
    assert results[name].result() == expected
