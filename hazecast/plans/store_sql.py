"""DuckDB reference queries for the expected results of `hazecast.plans.store`."""

from hazecast.plans.common_sql import (
    CURRENT_ROWS,
    expand_template,
    finite_or_null,
    utc_date,
)
from hazecast.plans.ingest_sql import (
    FEATURE_ROWS,
    FORECAST_WEATHER_ROWS,
    UNCLEANED_ROWS,
)
from hazecast.schemas import CALENDAR_COLUMNS, MEASURES, VALUE_COLUMNS

_VALUES = expand_template("@", VALUE_COLUMNS)
_ALL_NAMES = "[" + expand_template("'@'", VALUE_COLUMNS) + "]"

STORED_WRITES = f"SELECT *, 0 AS stage, {_ALL_NAMES} AS supplied FROM ({CURRENT_ROWS})"

UPDATE_WRITES = f"""
    SELECT DISTINCT * REPLACE ({expand_template(finite_or_null("@") + " AS @", MEASURES)}), 1 AS stage FROM feature_updates"""


def payload_writes(rows: str, stage: int = 1) -> str:
    return f"""
        SELECT city, ts, {stage} AS stage, fetched_at, payload_id AS update_id, {_VALUES},
               [name FOR name IN {_ALL_NAMES} IF name != 'aqi' OR shape = 'record'] AS supplied
        FROM ({rows})"""


def apply_writes(
    writes: list[str],
    extra_aggregates: str,
    order: str = "stage, fetched_at, update_id",
) -> str:
    """Build SQL that applies the writes in order as partial upserts, each setting only the columns it supplies."""
    value_exprs = expand_template(
        f"last(@ ORDER BY {order}) FILTER (list_contains(supplied, '@')) AS @",
        VALUE_COLUMNS,
    )
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT * FROM ({query})" for query in writes
    )
    return f"SELECT city, ts, {value_exprs}, {extra_aggregates} FROM ({union_sql}) GROUP BY city, ts"


LOADED = "max(stage) > 0 AS loaded"
LAST_PAYLOAD = "last(update_id ORDER BY stage, fetched_at, update_id) AS payload_id"

_IS_NEWEST_DELIVERY = """payload_id IN (
    SELECT payload_id FROM raw_payloads
    QUALIFY row_number() OVER (PARTITION BY city, file_name ORDER BY fetched_at DESC, payload_id DESC) = 1)"""

TODAYS_ROWS = f"SELECT * FROM ({FEATURE_ROWS}) WHERE file_name = 'raw_2024-03-28.json' AND {_IS_NEWEST_DELIVERY}"

BACKFILL_ROWS = f"""
    WITH files AS (
        SELECT day, 'raw_' || day || '.json' AS file_name
        FROM (SELECT DATE '2024-03-14' + unnest(range(15))::INT AS day)),
    means AS (
        SELECT city, day, avg(us_aqi) AS mean_aqi FROM ({UNCLEANED_ROWS}) JOIN files USING (file_name)
        WHERE row_date = day AND {_IS_NEWEST_DELIVERY} GROUP BY ALL)
    SELECT f.* REPLACE (timezone('UTC', files.day::TIMESTAMP) AS fetched_at,
                        {expand_template("d@.mean_aqi AS target_aqi_d@", "123")})
    FROM ({FEATURE_ROWS}) f JOIN files USING (file_name)
    {expand_template("LEFT JOIN means d@ ON d@.city = f.city AND d@.day = f.row_date + @", "123", " ")}
    WHERE {_IS_NEWEST_DELIVERY}"""

DAILY_FEATURE_LOAD = apply_writes([STORED_WRITES, payload_writes(TODAYS_ROWS)], LOADED)

_REFRESH_ROWS = f"""
    SELECT * FROM ({FEATURE_ROWS}) WHERE starts_with(file_name, 'range_') AND ends_with(file_name, '.json')"""

HOURLY_REFRESH = apply_writes(
    [STORED_WRITES, payload_writes(_REFRESH_ROWS)], LAST_PAYLOAD
)

BACKFILL_FEATURES = apply_writes([STORED_WRITES, payload_writes(BACKFILL_ROWS)], LOADED)

_ARCHIVED_ROWS = f"""
    SELECT * FROM ({FEATURE_ROWS})
    WHERE starts_with(file_name, 'raw_') AND ends_with(file_name, '.json') AND {_IS_NEWEST_DELIVERY}"""

ARCHIVE_REPLAY = apply_writes([payload_writes(_ARCHIVED_ROWS)], LAST_PAYLOAD)

_FORECAST_COLUMNS = (
    *CALENDAR_COLUMNS,
    "temperature_max",
    "temperature_min",
    "humidity",
    "wind_speed",
    "us_aqi",
)

_FORECAST_WEATHER_WRITES = f"""
    SELECT *, 1 AS stage, [{expand_template("'@'", _FORECAST_COLUMNS)}] AS supplied FROM ({FORECAST_WEATHER_ROWS})"""

REPOPULATE_FORECAST_WEATHER = apply_writes(
    [STORED_WRITES, _FORECAST_WEATHER_WRITES], LOADED, order="stage"
)

FEATURE_UPSERT = apply_writes([STORED_WRITES, UPDATE_WRITES], LOADED)

_CHANGES = "(set_@ IS NOT NULL AND set_@ IS DISTINCT FROM coalesce(lag(set_@ IGNORE NULLS) OVER replay, [NULL]))"

INGEST_SUMMARY = f"""
    WITH writes AS (
        SELECT *, {expand_template("if(list_contains(supplied, '@'), [@], NULL) AS set_@", VALUE_COLUMNS)}
        FROM (SELECT * FROM ({STORED_WRITES}) UNION ALL BY NAME SELECT * FROM ({UPDATE_WRITES}))),
    judged AS (
        SELECT load_id, city, ts, stage, row_number() OVER replay = 1 AS inserted,
               {expand_template(_CHANGES, VALUE_COLUMNS, " OR ")} AS differs
        FROM writes WINDOW replay AS (PARTITION BY city, ts ORDER BY stage, fetched_at, update_id))
    SELECT load_id, city, count(*) FILTER (inserted) AS n_inserted,
           count(*) FILTER (NOT inserted AND differs) AS n_changed,
           count(*) FILTER (NOT inserted AND NOT differs) AS n_unchanged,
           count(*) FILTER (inserted OR differs) AS n_written,
           {utc_date("min(ts)")} AS first_date, {utc_date("max(ts)")} AS last_date
    FROM judged WHERE stage = 1 GROUP BY load_id, city"""

STORE_COMPACTION = f"""
    SELECT city, ts, row_id, written_at, {utc_date("ts")} AS utc_date, n_versions, {_VALUES}
    FROM ({CURRENT_ROWS})
    JOIN (SELECT city, ts, count(*) AS n_versions FROM feature_store GROUP BY ALL) USING (city, ts)"""

FEATURE_RANGE_SCAN = f"""
    SELECT city, ts, (row_number() OVER (PARTITION BY city ORDER BY ts))::INT AS row_no, {_VALUES}
    FROM ({CURRENT_ROWS})
    WHERE ts BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-25 00:00:00+00'"""

LATEST_FEATURES = f"""
    SELECT city, ts, (row_number() OVER (PARTITION BY city ORDER BY ts DESC))::INT AS recency,
           coalesce(us_aqi, aqi) AS current_aqi, {_VALUES}
    FROM ({CURRENT_ROWS}) QUALIFY recency <= 1000"""

DATA_SUFFICIENCY = """
    SELECT *, n_rows < 100 AS backfill_due, n_rows >= 96 AS can_shift_targets, n_rows >= 20 AS can_train,
           n_rows >= 10 AS can_explore
    FROM (SELECT city, count(DISTINCT ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
          FROM locations LEFT JOIN feature_store USING (city) GROUP BY city)"""
