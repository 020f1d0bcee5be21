"""DuckDB reference queries that compute the expected results of `hazecast.plans.forecasts`."""

from hazecast.functions.aqi import ADVICE
from hazecast.plans.common_sql import (
    AS_OF,
    CURRENT_ROWS,
    LATEST_ROWS,
    LISTED_CITIES,
    advice_level,
    category,
    color,
    damped_calibration,
    expand_template,
    finite_or_null,
    sqrt_calibration,
    with_settings,
)
from hazecast.plans.registry_sql import PRODUCTION_ENTRIES, score_rows
from hazecast.plans.store_sql import LATEST_FEATURES

CALIBRATE_AQI = f"""
    SELECT city, ts, us_aqi, {sqrt_calibration("us_aqi")} AS sqrt_aqi, {damped_calibration("us_aqi")} AS damped_aqi
    FROM ({with_settings(CURRENT_ROWS)})"""

AQI_CATEGORY = f"""
    SELECT city, ts, aqi_value, {category("aqi_value")} AS category, {color("aqi_value")} AS color,
           {advice_level("aqi_value")} AS advice_level
    FROM (SELECT *, coalesce(us_aqi, aqi) AS aqi_value FROM ({with_settings(CURRENT_ROWS)}))"""

FORECAST_THREE_DAY = f"""
    SELECT city, horizon, ts, current_aqi, model_id, prediction AS raw_aqi,
           if(current_aqi IS NULL, prediction, 0.7 * {sqrt_calibration("current_aqi")} + 0.3 * {sqrt_calibration("prediction")})
               AS forecast_aqi
    FROM (SELECT city, ts, coalesce(us_aqi, aqi) AS current_aqi, unnest([1, 2, 3]) AS horizon FROM ({LATEST_ROWS}))
    JOIN ({LISTED_CITIES}) USING (city)
    LEFT JOIN ({score_rows(LATEST_ROWS)}) USING (city, ts, horizon)"""

FORECAST_ALERTS = f"""
    SELECT city, horizon, forecast_aqi AS aqi,
           if(forecast_aqi >= if(scale_1_5, 5, 200), 'hazardous', 'unhealthy') AS alert_level
    FROM ({FORECAST_THREE_DAY}) JOIN locations USING (city) WHERE forecast_aqi >= if(scale_1_5, 4, 150)"""

ALERT_LOG_APPEND = f"""
    SELECT * REPLACE ({finite_or_null("aqi")} AS aqi) FROM alert_log
    UNION ALL
    SELECT * FROM (
        SELECT NULL AS alert_id, city, aqi, 'Day +' || horizon AS forecast_date,
               'Hazardous AQI ' || round_even(aqi, 0)::BIGINT AS message, {AS_OF} AS created_at
        FROM ({FORECAST_ALERTS}) WHERE alert_level = 'hazardous')
    ANTI JOIN alert_log USING (city, forecast_date, created_at)"""

FORECAST_DOCUMENT = f"""
    SELECT city, count(horizon) > 0 AS has_data, {expand_template("max(forecast_aqi) FILTER (horizon = @) AS day_@", "123")},
           coalesce(string_agg(horizon || ':' || alert_level, ',' ORDER BY horizon), '') AS alerts,
           {expand_template("max(rmse) FILTER (horizon = @) AS rmse_@", "123")}
    FROM locations
    LEFT JOIN ({FORECAST_THREE_DAY}) USING (city)
    LEFT JOIN ({FORECAST_ALERTS}) USING (city, horizon)
    LEFT JOIN (SELECT model_id, {finite_or_null("metrics.rmse")} AS rmse FROM model_registry) USING (model_id)
    GROUP BY city"""

_UPCOMING_ROWS = f"""
    SELECT *, greatest(days_ahead, 1) AS horizon, clock::DATE AS local_date, strftime(clock, '%H:%M') AS local_time,
           dayname(clock) AS day_name
    FROM (SELECT *, timezone(zone, ts) AS clock,
                 (timezone(zone, ts)::DATE - timezone(zone, {AS_OF})::DATE)::INT AS days_ahead
          FROM ({LATEST_FEATURES}) JOIN ({LISTED_CITIES}) USING (city))
    WHERE days_ahead BETWEEN 0 AND 3 AND ts >= {AS_OF} - INTERVAL 1 HOUR AND temperature_max >= -10 AND humidity > 0"""

FORECAST_INPUTS = f"""
    SELECT city, ts, days_ahead, horizon, temperature_max, humidity, wind_speed, local_date, local_time, day_name
    FROM ({_UPCOMING_ROWS})"""

FORECAST_HOURLY = f"""
    WITH coming AS ({_UPCOMING_ROWS}),
    scores AS ({score_rows("SELECT * EXCLUDE (horizon) FROM coming")}),
    routed AS (
        SELECT c.*, coalesce(own.model_id, day_one.model_id) AS model_id,
               coalesce(own.prediction, day_one.prediction) AS raw_aqi
        FROM coming c
        LEFT JOIN scores own USING (city, ts, horizon)
        LEFT JOIN (SELECT * FROM scores WHERE horizon = 1) day_one USING (city, ts))
    SELECT city, ts, horizon, model_id, raw_aqi,
           median({damped_calibration("raw_aqi")})
               OVER (PARTITION BY city ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS aqi_predicted,
           temperature_max, humidity, wind_speed, local_date, local_time, day_name
    FROM routed"""

FORECAST_REPORT = f"""
    SELECT city, (row_number() OVER (PARTITION BY city ORDER BY local_date, local_time, ts))::INT AS line_no,
           local_date, day_name, local_time, aqi_predicted AS aqi, {category("aqi_predicted")} AS category,
           {advice_level("aqi_predicted")} AS advice_level,
           coalesce([{expand_template("'@'", ADVICE)}][{advice_level("aqi_predicted")}], 'N/A') AS advice
    FROM ({FORECAST_HOURLY}) JOIN locations USING (city)"""

DAILY_PEAK_FORECAST = f"""
    WITH hourly AS ({FORECAST_HOURLY}),
    days AS (
        SELECT city, scale_1_5, days_ahead, timezone(zone, {AS_OF})::DATE + days_ahead AS local_date
        FROM (SELECT *, unnest([1, 2, 3]) AS days_ahead FROM ({LISTED_CITIES}) SEMI JOIN hourly USING (city)))
    SELECT * EXCLUDE (scale_1_5), {category("peak_aqi")} AS category, {color("peak_aqi")} AS color
    FROM (SELECT days.*, count(ts) AS n_hours, max(aqi_predicted) AS peak_aqi
          FROM days LEFT JOIN hourly USING (city, local_date) GROUP BY ALL)"""

CURRENT_CONDITIONS = f"""
    WITH first_hours AS (
        SELECT city, ts AS first_ts, aqi_predicted FROM ({FORECAST_HOURLY})
        QUALIFY ts = min(ts) OVER (PARTITION BY city)),
    levels AS (
        SELECT city, scale_1_5, if(observed IS NULL, first_ts, ts) AS ts,
               if(observed IS NULL, aqi_predicted, {damped_calibration("observed")}) AS current_aqi,
               CASE WHEN observed IS NOT NULL THEN 'Current Observed'
                    WHEN first_ts IS NOT NULL THEN 'Current Predicted' END AS basis
        FROM (SELECT city, ts, coalesce(us_aqi, aqi) AS observed FROM ({LATEST_ROWS}))
        JOIN ({LISTED_CITIES}) USING (city) LEFT JOIN first_hours USING (city))
    SELECT * EXCLUDE (scale_1_5), {category("current_aqi")} AS category, {color("current_aqi")} AS color,
           {advice_level("current_aqi")} AS advice_level
    FROM levels"""

HISTORY_SUMMARY = f"""
    SELECT *, if(last_aqi > mean_aqi + 1e-9, 'Worsening', 'Improving') AS trend FROM (
        SELECT city, count(*) AS n_rows, avg(pm2_5) AS mean_pm2_5, avg(pm10) AS mean_pm10,
               avg(temperature_max) AS mean_temperature, avg(humidity) AS mean_humidity, avg(us_aqi) AS mean_aqi,
               max(us_aqi) AS peak_aqi, last(us_aqi ORDER BY ts) AS last_aqi
        FROM ({LATEST_FEATURES}) GROUP BY city)"""

OBSERVED_FORECAST_TIMELINE = f"""
    WITH hourly AS ({FORECAST_HOURLY}), recent AS (SELECT * FROM ({LATEST_FEATURES}) SEMI JOIN locations USING (city))
    SELECT city, 'Observed' AS series, (row_number() OVER (PARTITION BY city ORDER BY ts))::INT AS point_no,
           ts, us_aqi AS aqi
    FROM recent
    UNION ALL SELECT city, 'Predicted', 0, ts, us_aqi FROM recent SEMI JOIN hourly USING (city) WHERE recency = 1
    UNION ALL SELECT city, 'Predicted', (row_number() OVER (PARTITION BY city ORDER BY ts))::INT, ts, aqi_predicted
    FROM hourly"""

DASHBOARD_SNAPSHOT = f"""
    SELECT city, current_aqi, basis, peak_day_1, peak_day_2, peak_day_3, mean_aqi AS history_mean,
           peak_aqi AS history_peak, trend, outlook_mean, outlook_peak, {category("outlook_mean")} AS outlook_category,
           metrics.model AS lead_model, {finite_or_null("metrics.rmse")} AS lead_rmse
    FROM locations
    LEFT JOIN ({CURRENT_CONDITIONS}) USING (city)
    LEFT JOIN (SELECT city, {expand_template("max(peak_aqi) FILTER (days_ahead = @) AS peak_day_@", "123")}
               FROM ({DAILY_PEAK_FORECAST}) GROUP BY city) USING (city)
    LEFT JOIN ({HISTORY_SUMMARY}) USING (city)
    LEFT JOIN (SELECT city, avg(aqi_predicted) AS outlook_mean, max(aqi_predicted) AS outlook_peak
               FROM ({FORECAST_HOURLY}) GROUP BY city) USING (city)
    LEFT JOIN (SELECT city, metrics FROM ({PRODUCTION_ENTRIES}) WHERE horizon = 1) USING (city)"""
