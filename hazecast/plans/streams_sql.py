"""DuckDB reference queries for the expected results of `hazecast.plans.streams`, as one batch over all rows."""

from hazecast.plans.common_sql import CURRENT_ROWS, LATEST_ROWS, utc_date
from hazecast.plans.forecasts_sql import FORECAST_ALERTS, FORECAST_THREE_DAY
from hazecast.plans.ingest_sql import FEATURE_ROWS
from hazecast.plans.store_sql import (
    LAST_PAYLOAD,
    STORED_WRITES,
    UPDATE_WRITES,
    apply_writes,
    payload_writes,
)

STREAM_FEATURE_INGEST = apply_writes(
    [
        payload_writes(
            f"SELECT * FROM ({FEATURE_ROWS}) WHERE ends_with(file_name, '.json')"
        )
    ],
    LAST_PAYLOAD,
)

STREAM_LATE_REVISIONS = apply_writes(
    [f"SELECT *, written_at AS fetched_at FROM ({STORED_WRITES})", UPDATE_WRITES],
    "max(fetched_at) AS revised_at",
    order="fetched_at, stage, update_id",
)

STREAM_FORECAST_ALERTS = f"""
    SELECT city, horizon, ts, row_id, forecast_aqi, alert_level
    FROM ({FORECAST_THREE_DAY}) JOIN ({LATEST_ROWS}) USING (city, ts)
    LEFT JOIN ({FORECAST_ALERTS}) USING (city, horizon)"""

STREAM_DAILY_MEAN_AQI = f"""
    SELECT city, {utc_date("ts")} AS utc_date, count(*) AS n_rows, count(us_aqi) AS n_values,
           avg(us_aqi) AS mean_aqi, max(us_aqi) AS peak_aqi
    FROM ({CURRENT_ROWS}) GROUP BY ALL"""

STREAM_ROLLING_MEAN = f"""
    SELECT city, to_timestamp(3600 * (floor(epoch(ts) / 3600) + later)) AS period_end,
           count(us_aqi) AS n_values, avg(us_aqi) AS mean_aqi
    FROM (SELECT city, ts, us_aqi, unnest(range(1, 25)) AS later FROM ({CURRENT_ROWS}))
    GROUP BY ALL HAVING count(us_aqi) >= 24"""
