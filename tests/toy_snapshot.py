"""Generate a small synthetic test snapshot with a learnable signal and a wide range of edge cases."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from hazecast import schemas
from hazecast.plans import SNAPSHOT_DAY, SNAPSHOT_TIME
from hazecast.schemas import (
    DAILY_WEATHER_FIELDS,
    FEATURES,
    MEASURES,
    POLLUTANTS,
    TARGETS,
    VALUE_COLUMNS,
)
from tests.support import arrow_table

BUSY = "Busy"
QUOTED = 'Érle, "Old Town" 雾'
STUCK = "Stuck"
INDEX_ONLY = "Index only"
NO_AQI = "No AQI"
SHORT = "Short"
TINY = "Tiny"
UNLISTED = " BUSY "
NOTHING_STORED = "Nothing stored"

SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "raw_payloads": schemas.RAW_PAYLOADS,
    "columnar_fetches": schemas.COLUMNAR_FETCHES,
    "record_fetches": schemas.RECORD_FETCHES,
    "hourly_readings": schemas.HOURLY_READINGS,
    "feature_store": schemas.FEATURE_STORE,
    "feature_updates": schemas.FEATURE_UPDATES,
    "model_registry": schemas.MODEL_REGISTRY,
    "holdout_scores": schemas.HOLDOUT_SCORES,
    "alert_log": schemas.ALERT_LOG,
}

_MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
_LAST_HOUR = SNAPSHOT_TIME + timedelta(hours=80)


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feature_rows = _make_feature_store(rng)
    return {
        "locations": _make_locations(),
        "raw_payloads": _make_raw_payloads(rng),
        "columnar_fetches": _make_fetches(rng, _make_columnar_response),
        "record_fetches": _make_fetches(rng, _make_record_response),
        "hourly_readings": _make_hourly_readings(rng),
        "feature_store": feature_rows,
        "feature_updates": _make_feature_updates(rng, feature_rows),
        "model_registry": _make_model_registry(rng),
        "holdout_scores": _make_holdout_scores(rng),
        "alert_log": [
            dict(
                alert_id=i,
                city=INDEX_ONLY,
                aqi=aqi,
                forecast_date="Day +1",
                message="old",
                created_at=SNAPSHOT_TIME,
            )
            for i, aqi in enumerate((201.0, 201.0, math.nan))
        ],
    }


def _maybe_missing(
    dice: random.Random,
    value,
    probability: float = 0.1,
    replacements: tuple = _MISSING_VALUES,
):
    return dice.choice(replacements) if dice.random() < probability else value


def _maybe_null(dice: random.Random, value, probability: float = 0.1):
    return _maybe_missing(dice, value, probability, (None,))


def _make_locations() -> list[dict]:
    defaults = dict(
        lat=1.0,
        lon=2.0,
        tz="UTC",
        reference_aqi=96.0,
        calibrate=True,
        scale_1_5=False,
        prefer_columnar=True,
    )
    return [
        defaults | dict(city=BUSY, tz="Europe/Berlin", reference_aqi=60.0),
        defaults
        | dict(
            city=QUOTED, tz="Asia/Kathmandu", prefer_columnar=False, calibrate=False
        ),
        defaults | dict(city=STUCK, tz="Nowhere/Unset", reference_aqi=math.nan),
        defaults | dict(city=INDEX_ONLY, tz="America/Chicago", scale_1_5=True),
        defaults | dict(city=NO_AQI, tz="+05:00", reference_aqi=0.0),
        defaults | dict(city=SHORT, tz="Pacific/Auckland", reference_aqi=400.0),
        defaults | dict(city=TINY, tz="europe/berlin"),
        defaults | dict(city=NOTHING_STORED),
    ]


def _make_conditions(dice: random.Random, ts: datetime) -> dict:
    """Generate features for a timestamp. Pollution is a slow sinusoid whose phase is encoded in temperature, making it predictable."""
    phase = ts.timestamp() / 3600 / 40
    pm2_5 = round(50 + 35 * math.sin(phase) + dice.uniform(-2, 2), 2)
    return dict(
        row_date=ts.date(),
        hour_of_day=ts.hour,
        day_of_week=ts.weekday(),
        month_of_year=ts.month,
        is_weekend=int(ts.weekday() >= 5),
        temperature_max=round(10 + 22 * math.cos(phase), 1),
        temperature_min=round(2 + 22 * math.cos(phase), 1),
        precipitation=0.0,
        humidity=float(dice.randrange(0, 100, 5)),
        wind_speed=round(dice.uniform(0, 30), 1),
        pm2_5=pm2_5,
        pm10=2 * pm2_5,
        ozone=round(dice.uniform(10, 90), 1),
        nitrogen_dioxide=round(pm2_5 / 3 + dice.random(), 2),
        us_aqi=float(round(2.4 * pm2_5)),
        aqi_change_rate=round(dice.uniform(-0.2, 0.2), 3),
    )


def _make_feature_store(dice: random.Random) -> list[dict]:
    hours_by_city = {
        BUSY: 700,
        QUOTED: 330,
        STUCK: 130,
        INDEX_ONLY: 110,
        NO_AQI: 30,
        SHORT: 60,
        TINY: 5,
        UNLISTED: 100,
    }
    rows = []
    for city, n_hours in hours_by_city.items():
        timestamps = [
            _LAST_HOUR - timedelta(hours=offset)
            for offset in range(n_hours)
            if offset % 97 != 50
        ]
        if city == BUSY:
            timestamps += [
                ts + timedelta(minutes=20, microseconds=1) for ts in timestamps[60:130]
            ]
        for ts in timestamps:
            row = _make_conditions(dice, ts) | dict(
                city=city, ts=ts, written_at=SNAPSHOT_TIME - timedelta(hours=2)
            )
            row |= {
                name: _maybe_missing(dice, row[name], 0.03)
                for name in FEATURES
                if name in MEASURES
            }
            row |= dict(
                hour_of_day=_maybe_null(dice, ts.hour, 0.02),
                us_aqi=_maybe_missing(dice, row["us_aqi"], 0.003),
            )
            row |= {
                STUCK: dict(us_aqi=77.7),
                INDEX_ONLY: dict(us_aqi=None, aqi=float(dice.randint(1, 5))),
                NO_AQI: dict(us_aqi=math.nan, ozone=None),
                SHORT: {
                    TARGETS[0]: dice.uniform(50, 90),
                    TARGETS[1]: _maybe_null(dice, 60.0, 0.92),
                },
            }.get(city, {})
            rows.append(row)
    superseded_rows = [
        row | dict(us_aqi=499.0, pm2_5=None)
        for row in [*dice.sample(rows, 80), *[rows[3]] * 60]
    ]
    stale_rows = [
        row | dict(us_aqi=1.0, written_at=row["written_at"] - timedelta(days=1))
        for row in dice.sample(rows, 40)
    ]
    rows_with_ids = [
        row | dict(row_id=i)
        for i, row in enumerate([*superseded_rows, *rows, *stale_rows])
    ]
    return dice.sample(rows_with_ids, len(rows_with_ids))


def _make_feature_updates(dice: random.Random, feature_rows: list[dict]) -> list[dict]:
    keys = [(row["city"], row["ts"]) for row in feature_rows[:12]] + [
        (TINY, SNAPSHOT_TIME),
        ("New", SNAPSHOT_TIME),
    ]
    updates = []
    for update_id in range(150):
        city, ts = keys[0] if update_id % 3 == 0 else dice.choice(keys)
        supplied_columns = [
            *dice.sample(VALUE_COLUMNS, dice.choice((0, 1, 1, 2, 20))),
            *dice.sample(("US_AQI", "city", None), 1),
        ]
        metadata = dict(
            update_id=update_id,
            load_id=update_id % 4,
            city=city,
            ts=ts,
            supplied=supplied_columns,
        )
        values = {
            name: _maybe_missing(dice, dice.choice((0.0, 1.0)), 0.4)
            for name in MEASURES
        }
        updates.append(
            metadata
            | values
            | dict(fetched_at=SNAPSHOT_TIME - timedelta(hours=dice.randrange(5)))
        )
    return updates + dice.sample(updates, 20)


def _make_time_text(dice: random.Random, ts: datetime) -> str | None:
    formats = (
        "%Y-%m-%dT%H:%M",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%MZ",
        "%Y-%m-%dT%H:%M:%S+00:00",
        "%Y-%m-%dT%H:%M-01:00",
    )
    return _maybe_missing(
        dice,
        ts.strftime(dice.choice(formats)),
        0.04,
        (None, "", "n/a", "2024-02-30T10:00"),
    )


def _hourly_timestamps(day, n_hours: int = 24) -> list[datetime]:
    return [
        datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(hours=offset)
        for offset in range(n_hours)
    ]


def _make_json_number(dice: random.Random, value: float):
    return _maybe_missing(
        dice, value, 0.08, (None, "n/a", "NaN", "", f" {value} ", True, [value], 650, 0)
    )


def _make_columnar_body(dice: random.Random, day, n_days: int = 1) -> dict:
    hourly_rows = [
        _make_conditions(dice, ts) | dict(time=_make_time_text(dice, ts))
        for ts in _hourly_timestamps(day, 24 * n_days)
    ]
    hourly = {
        name: [_make_json_number(dice, row[name]) for row in hourly_rows]
        for name in ("us_aqi", *POLLUTANTS)
    }
    hourly |= dict(
        time=[row["time"] for row in hourly_rows],
        ozone=_maybe_missing(dice, hourly["ozone"][:9], 0.5, (None, 5, {})),
    )
    daily_rows = hourly_rows[::24][: dice.randint(0, n_days + 2)]
    daily = {
        field: [_make_json_number(dice, row[name]) for row in daily_rows]
        for name, field in DAILY_WEATHER_FIELDS.items()
    }
    return dict(
        weather=dict(
            daily=daily | dict(time=[str(row["row_date"]) for row in daily_rows])
        ),
        air_quality=dict(hourly=hourly),
    )


def _make_record_body(dice: random.Random, day) -> dict:
    def make_air_reading(ts: datetime) -> dict:
        values = dict(
            aqi=dice.randint(1, 5),
            pm2_5=_make_conditions(dice, ts)["pm2_5"],
            pm10=40.0,
            o3=30.5,
            no2=12.0,
        )
        time_field = {
            dice.choice(("datetime_iso", "datetime_iso", "timestamp")): _make_time_text(
                dice, ts
            )
        }
        return time_field | {
            name: _make_json_number(dice, value) for name, value in values.items()
        }

    def make_forecast_step(ts: datetime) -> dict:
        main = dict(
            temp_max=_make_json_number(dice, 21.5), temp_min=dice.random(), humidity=60
        )
        return dict(
            dt_txt=_maybe_missing(dice, f"{ts:%Y-%m-%d %H:%M:%S}", 0.1, ("soon", None)),
            main=_maybe_null(dice, main),
        )

    return dict(
        source=schemas.RECORD_SOURCE,
        weather=_maybe_null(
            dice,
            dict(
                temp_max=_make_json_number(dice, 20.0),
                temp_min=0,
                humidity=55,
                wind_speed=3.5,
            ),
        ),
        forecast_list=[
            make_forecast_step(ts) for ts in _hourly_timestamps(day, 48)[::6] * 2
        ],
        air_quality=dict(
            hourly=[
                _maybe_missing(dice, make_air_reading(ts), 0.03, (None, 7))
                for ts in _hourly_timestamps(day, 40)
            ]
        ),
    )


def _make_raw_payloads(dice: random.Random) -> list[dict]:
    files = []
    for city in (BUSY, QUOTED, TINY, NOTHING_STORED, UNLISTED):
        for days_ago in [*range(8), 0, 3, 14, 15]:
            day = SNAPSHOT_DAY - timedelta(days=days_ago)
            body = (
                _make_record_body(dice, day)
                if dice.random() < 0.25
                else _make_columnar_body(dice, day)
            )
            files.append(
                (
                    city,
                    f"raw_{day}.json" + _maybe_missing(dice, "", 0.05, (".tmp",)),
                    body,
                )
            )
        for days_ago in (1, 1, 2):
            day = SNAPSHOT_DAY - timedelta(days=days_ago)
            files.append(
                (
                    city,
                    f"range_{day}_{day + timedelta(days=2)}.json",
                    _make_columnar_body(dice, day, 3),
                )
            )
    payloads = []
    for payload_id, (city, file_name, body) in enumerate(files):
        text = json.dumps(body, indent=dice.choice((None, 2)))
        # Deliberately corrupt some bodies to test malformed payload handling.
        text = _maybe_missing(
            dice,
            text,
            0.12,
            (
                None,
                "",
                text[:-9],
                f"[{text}]",
                f"{text} x",
                "<html/>",
                '{"error": true}',
            ),
        )
        fetched_at = SNAPSHOT_TIME - timedelta(hours=dice.randrange(4))
        payloads.append(
            dict(
                payload_id=payload_id,
                city=city,
                file_name=file_name,
                fetched_at=fetched_at,
                body=text,
            )
        )
    return payloads + dice.sample(payloads, 8)


def _make_columnar_response(dice: random.Random, day) -> dict:
    timestamps = [
        _make_time_text(dice, ts)
        for ts in _hourly_timestamps(day, dice.choice((0, 6, 6)))
    ]
    air_quality = dict(
        time=_maybe_null(dice, timestamps),
        us_aqi=_maybe_null(
            dice, [_maybe_missing(dice, dice.uniform(20, 200)) for _ in range(6)]
        ),
    )
    weather = dict(
        time=[str(day)],
        temperature_2m_max=[_maybe_missing(dice, 18.5)][: dice.choice((0, 1, 1))],
    )
    return dict(
        air=_maybe_null(dice, air_quality),
        weather=_maybe_null(
            dice, {k: _maybe_null(dice, v, 0.2) for k, v in weather.items()}
        ),
    )


def _make_record_response(dice: random.Random, day) -> dict:
    def make_numeric_struct(*field_names: str) -> dict | None:
        return _maybe_null(
            dice,
            {
                name: _maybe_missing(dice, dice.choice((0.0, dice.uniform(1, 40))), 0.4)
                for name in field_names
            },
        )

    def make_weather() -> dict | None:
        return _maybe_null(
            dice,
            dict(
                main=make_numeric_struct(
                    "temp", "temp_max", "temp_min", "humidity", "pressure"
                ),
                wind=make_numeric_struct("speed"),
            ),
        )

    def make_air_readings(n_hours: int) -> list | None:
        readings = (
            dict(
                dt=_maybe_null(dice, int(ts.timestamp())),
                main=_maybe_null(dice, dict(aqi=2)),
                components=make_numeric_struct("pm2_5", "co"),
            )
            for ts in _hourly_timestamps(day, n_hours)
        )
        return _maybe_null(dice, [_maybe_null(dice, reading) for reading in readings])

    forecast = _maybe_null(dice, [make_weather() for _ in range(dice.randrange(4))])
    return dict(
        weather_now=make_weather(),
        weather_forecast=forecast,
        air_now=make_air_readings(1),
        air_forecast=make_air_readings(dice.randrange(5)),
    )


def _make_fetches(dice: random.Random, make_response) -> list[dict]:
    fetches = []
    for fetch_id in range(70):
        day = SNAPSHOT_DAY - timedelta(days=dice.choice((0, 0, 1, 2, 3, 4, 18, -3)))
        request = dict(
            fetch_id=fetch_id,
            city=dice.choice((BUSY, QUOTED, INDEX_ONLY, SHORT, STUCK, UNLISTED)),
            fetch_date=day,
        )
        response_metadata = dict(
            fetched_at=SNAPSHOT_TIME - timedelta(hours=fetch_id % 2),
            http_status=dice.choice((200, 200, 429, None)),
        )
        fetches.append(request | response_metadata | make_response(dice, day))
    return fetches


def _make_hourly_readings(dice: random.Random) -> list[dict]:
    readings = []
    for batch_id in range(14):
        batch = dict(
            batch_id=batch_id,
            city=dice.choice((BUSY, BUSY, QUOTED, UNLISTED)),
            provider=dice.choice(("record", "columnar")),
            fetched_at=SNAPSHOT_TIME - timedelta(hours=batch_id % 3),
        )
        for seq, ts in enumerate(
            _hourly_timestamps(
                SNAPSHOT_DAY + timedelta(days=dice.randrange(5)),
                dice.choice((3, 30, 70)),
            )
        ):
            values = {
                name: _maybe_missing(dice, round(dice.uniform(-20, 560), 2), 0.3)
                for name in ("us_aqi", *POLLUTANTS)
            }
            values |= dict(
                aqi=_maybe_missing(dice, 3.0, batch_id % 2),
                us_aqi=_maybe_missing(dice, values["us_aqi"], 0.1, (0.0,)),
            )
            readings.append(
                batch | values | dict(seq=seq, time_text=_make_time_text(dice, ts))
            )
    return readings + dice.sample(readings, 30)


def _make_model_registry(dice: random.Random) -> list[dict]:
    def make_metrics() -> dict | None:
        model_name = dice.choice(("Ridge", "RandomForest", None))
        return _maybe_null(
            dice,
            dict(
                model=model_name,
                rmse=_maybe_missing(dice, dice.uniform(5, 20)),
                mae=4.0,
                r2=0.5,
            ),
        )

    entries = []
    for model_id in range(90):
        feature_names = dice.sample(
            [*FEATURES, "us_aqi", "pm2_5", "row_date", "unknown", None],
            dice.choice((0, 5, 5, 9, 14)),
        )
        weights = [
            _maybe_missing(dice, dice.uniform(-0.5, 1), 0.005) for _ in feature_names
        ][: _maybe_missing(dice, 20, 0.05, (2,))]
        entries.append(
            dict(
                model_id=model_id,
                city=dice.choice(
                    (
                        BUSY,
                        BUSY,
                        QUOTED,
                        STUCK,
                        INDEX_ONLY,
                        NO_AQI,
                        UNLISTED,
                        NOTHING_STORED,
                    )
                ),
                horizon=_maybe_missing(dice, dice.randint(1, 3), 0.06, (None, 4)),
                model_version=f"v{model_id}",
                model_path="elsewhere",
                created_at=_maybe_null(
                    dice, SNAPSHOT_TIME - timedelta(hours=dice.randrange(18, 60))
                ),
                promoted=dice.random() < 0.8,
                metrics=make_metrics(),
                all_models_comparison=_maybe_null(
                    dice, [make_metrics() for _ in range(dice.randrange(4))]
                ),
                feature_names=_maybe_null(dice, feature_names, 0.03),
                weights=_maybe_null(dice, weights, 0.03),
                intercept=_maybe_missing(dice, dice.uniform(0, 120), 0.03),
            )
        )
    alert_model_specs = [
        (BUSY, 1, 5000.0),
        (QUOTED, 2, 900.0),
        (INDEX_ONLY, 1, 20.0),
        (INDEX_ONLY, 3, 25.0),
        (SHORT, 1, 300.0),
    ]
    return entries + [
        dict(
            model_id=model_id,
            city=city,
            horizon=horizon,
            model_version="alarming",
            model_path="elsewhere",
        )
        | dict(
            promoted=True, feature_names=["pm2_5"], weights=[0.01], intercept=intercept
        )
        for model_id, (city, horizon, intercept) in enumerate(
            alert_model_specs, start=len(entries)
        )
    ]


def _make_holdout_scores(dice: random.Random) -> list[dict]:
    scores = []
    for run_id in range(14):
        run = dict(
            run_id=run_id,
            city=dice.choice((BUSY, QUOTED, "New")),
            horizon=dice.randint(1, 3),
        )
        actuals = [
            dice.choice((50.0, 50.0 + run_id % 3 * i))
            for i in range(dice.choice((1, 6)))
        ]
        for candidate in dice.sample(
            ("Ridge", "RandomForest", "LSTM", "Zeta", "alpha"), 3
        ):
            error = dice.choice((1.0, 1.0, 30.0))
            scores += [
                run
                | dict(
                    candidate=candidate,
                    ts=SNAPSHOT_TIME,
                    actual=y,
                    predicted=_maybe_missing(dice, y + error, 0.05),
                )
                for y in actuals
            ]
    return scores
