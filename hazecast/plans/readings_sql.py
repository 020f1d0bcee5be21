"""DuckDB reference queries that compute the expected results of `hazecast.plans.readings`."""

from hazecast.plans.common_sql import (
    banded_aqi,
    calendar_columns,
    clip,
    expand_template,
    finite_or_null,
    parse_timestamp,
    pm25_aqi,
    with_settings,
)
from hazecast.schemas import POLLUTANTS

_MEASURES = ("us_aqi", "aqi", *POLLUTANTS)

_READINGS = f"""
    SELECT DISTINCT batch_id, seq, city, provider, fetched_at, {parse_timestamp("time_text")} AS ts,
           {expand_template(finite_or_null("@") + " AS @", _MEASURES)}
    FROM hourly_readings"""

_DATED_READINGS = f"""
    SELECT *, {calendar_columns("timezone(if(provider = 'record', zone, 'UTC'), ts)")} FROM ({with_settings(_READINGS)})"""

PARSE_TIMESTAMPS = f"""
    SELECT batch_id, seq, city, ts IS NOT NULL AS is_valid, ts,
           strftime(timezone(zone, ts), '%Y-%m-%d %H:%M:%S') AS local_time,
           row_date, hour_of_day, day_of_week, month_of_year, is_weekend
    FROM ({_DATED_READINGS})"""

PM25_TO_AQI = f"""
    SELECT batch_id, seq, {pm25_aqi("pm2_5")} AS pm25_aqi,
           coalesce(pm2_5 BETWEEN 0 AND 425.4 AND {banded_aqi("pm2_5")} IS NULL, false) AS between_bands,
           coalesce({pm25_aqi("pm2_5")}, 50 * aqi) AS unified_aqi
    FROM ({_READINGS})"""

AQI_CHANGE_RATE = f"""
    SELECT *, CASE WHEN previous_aqi != 0 THEN (us_aqi - previous_aqi) / greatest(previous_aqi, 1e-6) END
              AS aqi_change_rate
    FROM (SELECT batch_id, seq, us_aqi,
                 lag(us_aqi IGNORE NULLS) OVER (PARTITION BY batch_id ORDER BY seq) AS previous_aqi
          FROM ({_READINGS}))"""

CLEAN_FEATURES = f"""
    WITH kept AS (
        SELECT * FROM ({_READINGS}) WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY batch_id, city, ts ORDER BY seq) = 1),
    medians AS (SELECT batch_id, {expand_template("median(@) AS median_@", _MEASURES)} FROM kept GROUP BY batch_id)
    SELECT batch_id, seq, city, ts,
           {expand_template(clip("coalesce(@, median_@)") + " AS @", ("us_aqi", "aqi"))},
           {expand_template("coalesce(@, median_@) AS @", POLLUTANTS)},
           {expand_template("(kept.@ IS NULL AND median_@ IS NOT NULL)::INT", _MEASURES, " + ")} AS n_filled
    FROM kept JOIN medians USING (batch_id)"""

DAILY_MEAN_AQI = f"""
    SELECT city, row_date, batch_id, count(value) AS n_values, avg(value) AS mean_aqi
    FROM (SELECT *, if(provider = 'record', coalesce({pm25_aqi("pm2_5")}, 50 * aqi), us_aqi) AS value
          FROM ({_DATED_READINGS}) WHERE ts IS NOT NULL
          QUALIFY batch_id = first(batch_id) OVER (PARTITION BY city, row_date ORDER BY fetched_at DESC, batch_id DESC))
    GROUP BY ALL"""

CALENDAR_TARGETS = f"""
    WITH means AS ({DAILY_MEAN_AQI})
    SELECT r.batch_id, seq, r.city, ts, r.row_date, {expand_template("d@.mean_aqi AS target_aqi_d@", "123")}
    FROM ({_DATED_READINGS}) r
    {expand_template("LEFT JOIN means d@ ON d@.city = r.city AND d@.row_date = r.row_date + @", "123", " ")}
    WHERE ts IS NOT NULL"""
