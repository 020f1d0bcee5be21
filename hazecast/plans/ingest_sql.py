"""DuckDB reference queries that compute the expected results of `hazecast.plans.ingest`."""

from hazecast.plans.common_sql import (
    calendar_columns,
    clip,
    expand_template,
    finite_or_null,
    parse_timestamp,
    pm25_aqi,
    utc_date,
    with_settings,
)
from hazecast.schemas import (
    DAILY_WEATHER_FIELDS,
    POLLUTANTS,
    RECORD_COMPONENTS,
    TARGETS,
    VALUE_COLUMNS,
    WEATHER_COLUMNS,
)


def number(expr: str) -> str:
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END"


def _newest_successful(fetch_table: str) -> str:
    return f"""SELECT * FROM {fetch_table} WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY city, fetch_date ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def _forecast_values(field: str) -> str:
    return f"[{finite_or_null(f'step.{field}')} FOR step IN weather_forecast]"


UNION_CURRENT_FORECAST = f"""
    WITH calls AS ({with_settings("SELECT * FROM record_fetches WHERE http_status = 200")}),
    entries AS (
        SELECT fetch_id, city, zone, 'current' AS origin, unnest(air_now) AS e, generate_subscripts(air_now, 1) AS place
        FROM calls
        UNION ALL
        SELECT fetch_id, city, zone, 'forecast', unnest(air_forecast), generate_subscripts(air_forecast, 1) FROM calls),
    timed AS (
        SELECT *, to_timestamp(e.dt) AS ts, (epoch(timezone(zone, to_timestamp(e.dt)))::BIGINT - e.dt) // 60 AS shift
        FROM entries WHERE e.dt IS NOT NULL)
    SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY origin, place) - 1)::INT AS seq,
           city, origin, ts,
           strftime(timezone(zone, ts), '%Y-%m-%dT%H:%M:%S') || if(shift < 0, '-', '+')
               || printf('%02d:%02d', abs(shift) // 60, abs(shift) % 60) AS datetime_iso,
           e.main.aqi AS aqi, {expand_template(finite_or_null("e.components.@") + " AS @", RECORD_COMPONENTS)}
    FROM timed"""

WEATHER_SUMMARY = f"""
    SELECT fetch_id, city,
           coalesce({finite_or_null("weather_now.main.temp_max")}, {finite_or_null("weather_now.main.temp")},
                    list_max({_forecast_values("main.temp")})) AS temp_max,
           coalesce({finite_or_null("weather_now.main.temp_min")}, {finite_or_null("weather_now.main.temp")},
                    list_min({_forecast_values("main.temp")})) AS temp_min,
           coalesce({finite_or_null("weather_now.main.humidity")}, list_avg({_forecast_values("main.humidity")})) AS humidity,
           {finite_or_null("weather_now.main.pressure")} AS pressure,
           coalesce({finite_or_null("weather_now.wind.speed")}, list_avg({_forecast_values("wind.speed")})) AS wind_speed
    FROM record_fetches WHERE http_status = 200"""

HARMONIZE_WEATHER = f"""
    SELECT f.city, fetch_date, fetch_id, temp_max AS temperature_2m_max, temp_min AS temperature_2m_min,
           0::DOUBLE AS precipitation_sum, {finite_or_null("weather_now.main.humidity")} AS relative_humidity_2m_mean,
           {finite_or_null("weather_now.wind.speed")} AS wind_speed_10m_max
    FROM ({_newest_successful("record_fetches")}) f JOIN ({WEATHER_SUMMARY}) USING (fetch_id)"""

_REQUESTED_DAYS = "SELECT city, fetch_date FROM columnar_fetches UNION SELECT city, fetch_date FROM record_fetches"

FETCH_AND_ARCHIVE = f"""
    WITH days AS ({with_settings(_REQUESTED_DAYS)}),
    chosen AS (
        SELECT city, fetch_date, c.fetch_id AS c_id, h.fetch_id AS r_id, c.air, c.weather, h.temperature_2m_max,
               CASE WHEN c.fetch_id IS NOT NULL AND (prefer_columnar OR h.fetch_id IS NULL) THEN 'columnar'
                    WHEN h.fetch_id IS NOT NULL THEN 'record' END AS air_provider
        FROM days
        LEFT JOIN ({_newest_successful("columnar_fetches")}) c USING (city, fetch_date)
        LEFT JOIN ({HARMONIZE_WEATHER}) h USING (city, fetch_date)),
    entries AS (SELECT fetch_id AS r_id, count(*) AS n FROM ({UNION_CURRENT_FORECAST}) GROUP BY ALL)
    SELECT city, fetch_date, if(air_provider IS NULL, NULL, 'raw_' || fetch_date || '.json') AS file_name,
           air_provider, if(air_provider = 'columnar', c_id, r_id) AS air_fetch_id,
           if(r_id IS NULL, air_provider, 'record') AS weather_provider, coalesce(r_id, c_id) AS weather_fetch_id,
           (CASE air_provider WHEN 'columnar' THEN coalesce(len(air.time), 0)
                              WHEN 'record' THEN coalesce(n, 0) END)::INT AS n_entries,
           if(r_id IS NULL, {finite_or_null("weather.temperature_2m_max[1]")}, temperature_2m_max) AS temperature_max
    FROM chosen LEFT JOIN entries USING (r_id)"""

MISSING_DATES = """
    SELECT * FROM (
        SELECT city, missing_date, 'raw_' || missing_date || '.json' AS file_name
        FROM (SELECT city, DATE '2024-03-14' + unnest(range(15))::INT AS missing_date FROM locations))
    ANTI JOIN raw_payloads USING (city, file_name)"""

PAYLOADS = """
    SELECT * EXCLUDE (parsed), if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc,
           CASE WHEN json_type(parsed) = 'OBJECT'
                THEN if((parsed ->> '$.source') = 'openweather', 'record', 'columnar') END AS shape
    FROM (SELECT DISTINCT payload_id, city, file_name, fetched_at, TRY_CAST(body AS JSON) AS parsed
          FROM raw_payloads)"""

_ARRAYS = ("us_aqi", *POLLUTANTS)

DECODE_HOURLY_ARRAYS = f"""
    WITH arrays AS (
        SELECT payload_id, city, {expand_template("doc ->> '$.air_quality.hourly.@[*]' AS @", ("time", *_ARRAYS))}
        FROM ({PAYLOADS}) WHERE shape = 'columnar'),
    entries AS (
        SELECT payload_id, city, unnest(range(len(time)))::INT AS seq, {expand_template("unnest(@) AS @", ("time", *_ARRAYS))}
        FROM arrays)
    SELECT payload_id, seq, city, {parse_timestamp("e.time")} AS ts, {expand_template(number("e.@") + " AS @", _ARRAYS)}
    FROM entries e WHERE seq IS NOT NULL"""

_DAILY_ARRAYS = ", ".join(
    f"doc ->> '$.weather.daily.{field}[*]' AS {name}"
    for name, field in DAILY_WEATHER_FIELDS.items()
)

DECODE_DAILY_WEATHER = rf"""
    WITH arrays AS (
        SELECT payload_id, city, doc ->> '$.weather.daily.time[*]' AS time, {_DAILY_ARRAYS}
        FROM ({PAYLOADS}) WHERE shape = 'columnar'),
    days AS (
        SELECT payload_id, city, unnest(range(len(time)))::INT AS seq, {expand_template("unnest(@) AS @", ("time", *WEATHER_COLUMNS))}
        FROM arrays)
    SELECT payload_id, seq, city,
           CASE WHEN regexp_full_match(d.time, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST(d.time AS DATE) END AS weather_date,
           {expand_template(number("d.@") + " AS @", WEATHER_COLUMNS)}
    FROM days d WHERE seq IS NOT NULL"""

_HOURS_WITH_WEATHER = f"""
    SELECT h.*, {expand_template("d.@", WEATHER_COLUMNS)},
           CASE WHEN weather_date = {utc_date("ts")} THEN 'date'
                WHEN d.seq = 0 THEN 'first' ELSE 'none' END AS weather_from
    FROM ({DECODE_HOURLY_ARRAYS}) h
    LEFT JOIN ({DECODE_DAILY_WEATHER}) d
        ON d.payload_id = h.payload_id AND (weather_date = {utc_date("ts")} OR d.seq = 0)
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.payload_id, h.seq ORDER BY weather_from, d.seq) = 1"""

JOIN_DAILY_WEATHER = f"""
    SELECT payload_id, seq, city, ts, weather_from, {expand_template("@", WEATHER_COLUMNS)} FROM ({_HOURS_WITH_WEATHER})"""

_RECORD_ENTRIES = f"""
    SELECT *, {parse_timestamp("time_text")} AS ts FROM (
        SELECT *, coalesce(nullif(e ->> '$.datetime_iso', ''), e ->> '$.timestamp') AS time_text FROM (
            SELECT payload_id, city, w, unnest(range(len(entries)))::INT AS seq, unnest(entries) AS e
            FROM (SELECT *, doc -> '$.weather' AS w, doc -> '$.air_quality.hourly[*]' AS entries
                  FROM ({PAYLOADS}) WHERE shape = 'record')))"""

DECODE_HOURLY_RECORDS = f"""
    SELECT *, coalesce({pm25_aqi("pm2_5")}, 50 * aqi) AS us_aqi FROM (
        SELECT payload_id, seq, city, ts,
               {number("(w ->> '$.temp_max')")} AS temperature_max, {number("(w ->> '$.temp_min')")} AS temperature_min,
               {expand_template(number("(w ->> '$.@')") + " AS @", ("humidity", "wind_speed"))},
               {expand_template(number("(e ->> '$.@')") + " AS @", ("pm2_5", "pm10"))},
               {number("(e ->> '$.o3')")} AS ozone, {number("(e ->> '$.no2')")} AS nitrogen_dioxide,
               {number("(e ->> '$.aqi')")} AS aqi
        FROM ({_RECORD_ENTRIES}) WHERE ts IS NOT NULL)"""

PAYLOAD_VALIDATION = f"""
    WITH counts AS (
        SELECT payload_id, count(*) AS n, count(ts) AS n_valid
        FROM (SELECT payload_id, ts FROM ({DECODE_HOURLY_ARRAYS})
              UNION ALL SELECT payload_id, ts FROM ({_RECORD_ENTRIES}))
        GROUP BY ALL)
    SELECT payload_id, city, file_name, shape,
           CASE WHEN shape IS NULL THEN 'corrupt' WHEN n_valid > 0 THEN 'ok' ELSE 'empty' END AS verdict,
           if(shape IS NULL, NULL, coalesce(n, 0))::INT AS n_entries,
           if(shape IS NULL, NULL, coalesce(n - n_valid, 0))::INT AS n_bad_times
    FROM ({PAYLOADS}) LEFT JOIN counts USING (payload_id)"""

UNCLEANED_ROWS = f"""
    SELECT *, {calendar_columns("timezone(if(shape = 'record', zone, 'UTC'), ts)")}
    FROM (SELECT *, 'columnar' AS shape FROM ({_HOURS_WITH_WEATHER})
          UNION ALL BY NAME SELECT *, 'record' AS shape FROM ({DECODE_HOURLY_RECORDS}))
    JOIN ({with_settings("SELECT DISTINCT payload_id, city, file_name, fetched_at FROM raw_payloads")})
        USING (payload_id, city)"""

_MEDIAN_FILL_TEMPLATE = "coalesce(@, median(@) OVER (PARTITION BY payload_id))"

FEATURE_ROWS = f"""
    WITH rated AS (
        SELECT *, CASE WHEN previous != 0 THEN (us_aqi - previous) / greatest(previous, 1e-6) END AS aqi_change_rate
        FROM (SELECT *, lag(us_aqi IGNORE NULLS) OVER (PARTITION BY payload_id ORDER BY seq) AS previous
              FROM ({UNCLEANED_ROWS}))
        QUALIFY row_number() OVER (PARTITION BY payload_id, ts ORDER BY seq) = 1)
    SELECT * REPLACE ({expand_template(_MEDIAN_FILL_TEMPLATE + " AS @", (*WEATHER_COLUMNS, *POLLUTANTS, "aqi_change_rate"))},
                      {expand_template(clip(_MEDIAN_FILL_TEMPLATE) + " AS @", ("us_aqi", "aqi"))}),
           {expand_template("NULL::DOUBLE AS @", TARGETS)}
    FROM rated"""

PAYLOAD_FEATURES = f"SELECT payload_id, ts, city, {expand_template('@', VALUE_COLUMNS)} FROM ({FEATURE_ROWS})"

FORECAST_WEATHER_ROWS = f"""
    WITH newest AS (
        SELECT city, payload_id, doc -> '$.forecast_list[*]' AS steps
        FROM ({PAYLOADS}) WHERE shape = 'record' AND json_array_length(doc, '$.forecast_list') > 0
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, payload_id DESC) = 1),
    steps AS (
        SELECT *, step ->> '$.dt_txt' AS time_text
        FROM (SELECT city, payload_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS place FROM newest)),
    timed AS (SELECT *, {parse_timestamp("time_text")} AS ts FROM steps WHERE length(time_text) = 19 AND time_text[11] = ' ')
    SELECT city, ts, payload_id, {calendar_columns("timezone(zone, ts)")},
           {number("(step ->> '$.main.temp_max')")} AS temperature_max,
           {number("(step ->> '$.main.temp_min')")} AS temperature_min,
           {number("(step ->> '$.main.humidity')")} AS humidity,
           {number("(step ->> '$.wind.speed')")} AS wind_speed
    FROM ({with_settings("SELECT * FROM timed WHERE ts IS NOT NULL")})
    QUALIFY place = max(place) OVER (PARTITION BY city, ts)"""
