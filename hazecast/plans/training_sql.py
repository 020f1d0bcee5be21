"""DuckDB reference queries for the expected results of `hazecast.plans.training` that need no fitted model."""

from hazecast.plans.forecasts_sql import FORECAST_HOURLY
from hazecast.plans.registry_sql import MODEL_STALENESS, PRODUCTION_ENTRIES
from hazecast.plans.store_sql import (
    BACKFILL_ROWS,
    DATA_SUFFICIENCY,
    LOADED,
    STORED_WRITES,
    TODAYS_ROWS,
    apply_writes,
    payload_writes,
)
from hazecast.plans.training_data_sql import (
    TRAINING_MATRIX,
    training_matrix_sql,
    trainable_rows_sql,
)

_REFRESH_WRITES = [
    STORED_WRITES,
    payload_writes(
        f"SELECT * FROM ({BACKFILL_ROWS}) WHERE city IN (SELECT city FROM history WHERE backfill_due)"
    ),
    payload_writes(TODAYS_ROWS, stage=2),
]

MASTER_REFRESH = f"""
    WITH history AS ({DATA_SUFFICIENCY}), refreshed AS ({apply_writes(_REFRESH_WRITES, LOADED)})
    SELECT city, history.n_rows AS rows_before, backfill_due, coalesce(n_after, 0) AS rows_after,
           coalesce(n_labelled, 0) AS labelled_rows, mean_aqi, training_due,
           if(training_due, coalesce(n_horizons, 0), 0)::INT AS horizons_trained
    FROM history JOIN ({MODEL_STALENESS}) USING (city)
    LEFT JOIN (SELECT city, count(*) AS n_after, count(target_aqi_d1) AS n_labelled, avg(us_aqi) AS mean_aqi
               FROM refreshed GROUP BY city) USING (city)
    LEFT JOIN (SELECT city, count(DISTINCT horizon) AS n_horizons
               FROM ({training_matrix_sql(trainable_rows_sql("SELECT * FROM refreshed"))}) GROUP BY city) USING (city)"""

# The feature store and training matrix built by a cold start.
COLD_START_ROWS = apply_writes([payload_writes(BACKFILL_ROWS)], LOADED)
COLD_START_MATRIX = training_matrix_sql(trainable_rows_sql(COLD_START_ROWS))

# The model repair report, excluding columns that describe the retrained models.
REPAIR_FINDINGS = f"""
    WITH pairs AS (
        SELECT city, horizon, model_id,
               CASE WHEN usable THEN 'ok' WHEN NOT usable THEN 'lost' ELSE 'missing' END AS status,
               status != 'ok' AND is_trainable IS NOT NULL AS retrained, status = 'ok' OR retrained AS is_sound
        FROM (SELECT city, unnest([1, 2, 3]) AS horizon FROM locations)
        LEFT JOIN ({PRODUCTION_ENTRIES}) USING (city, horizon)
        LEFT JOIN (SELECT DISTINCT city, horizon, true AS is_trainable FROM ({TRAINING_MATRIX})) USING (city, horizon))
    SELECT city, horizon, model_id, status, retrained,
           CASE WHEN status = 'ok' THEN horizon WHEN had_day_one THEN 1 END AS serving_before,
           CASE WHEN is_sound THEN horizon WHEN has_day_one THEN 1 END AS serving_after,
           coalesce(n_hours, 0) AS n_hours, mean_before
    FROM pairs
    JOIN (SELECT city, status = 'ok' AS had_day_one, is_sound AS has_day_one FROM pairs WHERE horizon = 1) USING (city)
    LEFT JOIN (SELECT city, horizon, count(*) AS n_hours, avg(raw_aqi) AS mean_before
               FROM ({FORECAST_HOURLY}) GROUP BY city, horizon) USING (city, horizon)"""
