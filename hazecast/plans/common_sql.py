"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over speed, and reimplement every business rule rather than import it.
"""

from collections.abc import Iterable

from hazecast.schemas import CALENDAR_COLUMNS, MEASURES

AS_OF = "TIMESTAMPTZ '2024-03-28 20:00:00+00'"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing `@` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def clip(value: str, low: int = 0, high: int = 500) -> str:
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    seconds = f"CASE WHEN {text}[17] = ':' THEN {text}[17:19] ELSE ':00' END"
    offset = f"""CASE WHEN length({text}) > 20 THEN
        if({text}[-6] = '-', -1, 1) * (TRY_CAST({text}[-5:-4] AS INT) * 60 + TRY_CAST({text}[-2:] AS INT)) ELSE 0 END"""
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text}[1:4] != '0000'
        THEN timezone('UTC', TRY_CAST({text}[1:16] || {seconds} AS TIMESTAMP) - to_minutes({offset})) END"""


def calendar_columns(local_ts: str) -> str:
    return f"""({local_ts})::DATE AS row_date, hour({local_ts})::INT AS hour_of_day,
        (isodow({local_ts}) - 1)::INT AS day_of_week, month({local_ts})::INT AS month_of_year,
        (isodow({local_ts}) > 5)::INT AS is_weekend"""


def banded_aqi(pm: str) -> str:
    """Return SQL for the unrounded PM2.5 AQI, which is null outside the breakpoint ranges."""
    return f"""CASE
        WHEN {pm} BETWEEN 0 AND 9.0 THEN 50 / 9.0 * {pm}
        WHEN {pm} BETWEEN 9.1 AND 35.4 THEN 49 / 26.3 * ({pm} - 9.1) + 51
        WHEN {pm} BETWEEN 35.5 AND 55.4 THEN 49 / 19.9 * ({pm} - 35.5) + 101
        WHEN {pm} BETWEEN 55.5 AND 125.4 THEN 49 / 69.9 * ({pm} - 55.5) + 151
        WHEN {pm} BETWEEN 125.5 AND 225.4 THEN 99 / 99.9 * ({pm} - 125.5) + 201
        WHEN {pm} BETWEEN 225.5 AND 325.4 THEN 99 / 99.9 * ({pm} - 225.5) + 301
        WHEN {pm} BETWEEN 325.5 AND 425.4 THEN 99 / 99.9 * ({pm} - 325.5) + 401 END"""


def pm25_aqi(pm: str) -> str:
    return f"CASE WHEN {pm} > 425.4 THEN 500 WHEN {pm} >= 0 THEN coalesce(round({banded_aqi(pm)}, 1), 0) END"


def sqrt_calibration(aqi: str) -> str:
    blended = f"{aqi} * sqrt(r / {aqi}) + r * (1 - sqrt(r / {aqi}))"
    return f"CASE WHEN calibrate AND r > 0 AND {aqi} > r * 1.5 THEN {clip(blended)} ELSE {aqi} END"


def damped_calibration(aqi: str) -> str:
    return f"""CASE WHEN calibrate AND r > 0 AND {aqi} > r * 1.3 THEN {clip(f"r + ({aqi} - r) * 0.15")}
        WHEN calibrate AND r > 0 AND {aqi} < r * 0.5 THEN ({aqi} + r) / 2 ELSE {aqi} END"""


def advice_level(aqi: str) -> str:
    return f"""CASE WHEN {aqi} <= 50 THEN 1 WHEN {aqi} <= 100 THEN 2 WHEN {aqi} <= 150 THEN 3
        WHEN {aqi} <= 200 THEN 4 WHEN {aqi} > 200 THEN 5 END"""


def _by_scale(aqi: str, five_point_values: str, us_values: str, null_value: str) -> str:
    return f"""CASE WHEN {aqi} IS NULL THEN '{null_value}'
        WHEN scale_1_5 AND {aqi} <= 10 THEN {five_point_values}[greatest(1, least(5, round_even({aqi}, 0)))::INT]
        ELSE {us_values}[{advice_level(aqi)}] END"""


def category(aqi: str) -> str:
    us_categories = (
        "['Good', 'Moderate', 'Unhealthy (sensitive)', 'Unhealthy', 'Hazardous']"
    )
    return _by_scale(
        aqi, "['Good', 'Fair', 'Moderate', 'Poor', 'Very Poor']", us_categories, "N/A"
    )


def color(aqi: str) -> str:
    colors = "['#00e400', '#ffff00', '#ff7e00', '#ff0000', '#7e0023']"
    return _by_scale(aqi, colors, colors, "gray")


def error_metrics(actual: str, predicted: str) -> str:
    mse = f"avg(({predicted} - {actual}) ** 2)"
    return f"""sqrt({mse}) AS rmse, avg(abs({predicted} - {actual})) AS mae,
        CASE WHEN var_pop({actual}) < 1e-10 THEN 0
             ELSE {clip(f"1 - {mse} / var_pop({actual})", -1, 1)} END AS r2"""


def pearson(x: str, y: str) -> str:
    return f"""CASE WHEN least(regr_sxx({y}, {x}), regr_syy({y}, {x})) / regr_count({y}, {x}) >= 1e-10
        THEN if(abs(corr({y}, {x})) < 1e-9, 0, corr({y}, {x})) END"""


LISTED_CITIES = f"""
    SELECT city, {finite_or_null("reference_aqi")} AS r, calibrate, scale_1_5, prefer_columnar,
           if(tz IN (SELECT name FROM pg_timezone_names()), tz, 'UTC') AS zone
    FROM locations"""


def with_settings(query: str) -> str:
    """Return SQL that joins each city's settings onto `query`, using defaults for unlisted cities."""
    return f"""
        SELECT x.*, if(l.city IS NULL, 96, l.r) AS r, coalesce(calibrate, true) AS calibrate,
               coalesce(scale_1_5, false) AS scale_1_5, coalesce(prefer_columnar, true) AS prefer_columnar,
               coalesce(zone, 'UTC') AS zone
        FROM ({query}) x LEFT JOIN ({LISTED_CITIES}) l ON l.city = x.city"""


CURRENT_ROWS = f"""
    SELECT city, ts, row_id, written_at, {expand_template("@", CALENDAR_COLUMNS)}, {expand_template(finite_or_null("@") + " AS @", MEASURES)}
    FROM feature_store
    QUALIFY row_number() OVER (PARTITION BY city, ts ORDER BY written_at DESC, row_id DESC) = 1"""

LATEST_ROWS = f"SELECT * FROM ({CURRENT_ROWS}) QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC) = 1"
