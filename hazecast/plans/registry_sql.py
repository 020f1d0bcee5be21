"""DuckDB reference queries that compute the expected results of `hazecast.plans.registry`."""

from hazecast.plans.common_sql import (
    AS_OF,
    CURRENT_ROWS,
    expand_template,
    error_metrics,
    finite_or_null,
)
from hazecast.plans.training_data_sql import with_shifted_targets
from hazecast.schemas import NUMERIC_COLUMNS

_METRICS = ("rmse", "mae", "r2")

REGRESSION_METRICS = f"""
    SELECT * REPLACE ({expand_template("if(failed, NULL, @) AS @", _METRICS)}) FROM (
        SELECT run_id, city, horizon, candidate, count(*) AS n_rows, count(actual + predicted) < count(*) AS failed,
               {error_metrics("actual", "predicted")}
        FROM (SELECT * REPLACE ({expand_template(finite_or_null("@") + " AS @", ("actual", "predicted"))}) FROM holdout_scores)
        GROUP BY run_id, city, horizon, candidate)"""

SELECT_BEST_MODEL = f"""
    SELECT run_id, city, horizon, candidate, n_candidates, rmse, mae, r2
    FROM (SELECT *, (count(*) OVER run)::INT AS n_candidates, min(rmse) OVER run AS lowest
          FROM ({REGRESSION_METRICS}) WHERE NOT failed WINDOW run AS (PARTITION BY run_id, city, horizon))
    WHERE rmse <= lowest + 1e-9
    QUALIFY row_number() OVER (
        PARTITION BY run_id, city, horizon
        ORDER BY list_position(['Ridge', 'RandomForest', 'LSTM'], candidate) NULLS LAST, candidate) = 1"""

PRODUCTION_MODELS = """
    SELECT model_id, city, horizon,
           promoted AND NOT EXISTS (
               SELECT 1 FROM model_registry later
               WHERE later.city = m.city AND later.promoted AND later.model_id > m.model_id
                 AND (later.horizon IS NULL OR later.horizon = m.horizon)) AS production,
           coalesce(isfinite(intercept) AND len(feature_names) > 0 AND len(weights) = len(feature_names)
                    AND len([w FOR w IN weights IF isfinite(w)]) = len(weights), false) AS usable,
           row_number() OVER (PARTITION BY city ORDER BY created_at DESC NULLS LAST, model_id DESC) = 1 AS newest
    FROM model_registry m"""

PRODUCTION_ENTRIES = f"""
    SELECT m.*, usable FROM model_registry m JOIN ({PRODUCTION_MODELS}) p USING (model_id) WHERE production"""

SERVING_MODELS = (
    f"SELECT * FROM ({PRODUCTION_ENTRIES}) WHERE usable AND horizon IN (1, 2, 3)"
)

ROUTE_MODELS = f"""
    SELECT city, wanted AS horizon, model_id, m.horizon != wanted AS stands_in
    FROM (SELECT *, unnest([1, 2, 3]) AS wanted FROM ({SERVING_MODELS})) m WHERE m.horizon IN (1, wanted)
    QUALIFY m.horizon = max(m.horizon) OVER (PARTITION BY city, wanted)"""

REGISTER_MODEL = f"""
    WITH winners AS ({SELECT_BEST_MODEL}),
    last_run AS (SELECT * FROM winners QUALIFY run_id = max(run_id) OVER (PARTITION BY city, horizon)),
    versions AS (
        SELECT city, horizon, count(*) AS n_versions
        FROM (SELECT city, horizon FROM winners UNION ALL SELECT city, horizon FROM model_registry) GROUP BY ALL)
    SELECT city, horizon, run_id, if(run_id IS NULL, model_id, NULL) AS model_id,
           if(run_id IS NULL, metrics.model, candidate) AS candidate,
           if(run_id IS NULL, {finite_or_null("metrics.rmse")}, last_run.rmse) AS rmse,
           if(run_id IS NULL, NULL, stored.model_id) AS replaced_model_id, n_versions
    FROM versions LEFT JOIN last_run USING (city, horizon)
    LEFT JOIN (SELECT city, horizon, model_id, metrics FROM ({PRODUCTION_ENTRIES})) stored USING (city, horizon)
    WHERE run_id IS NOT NULL OR stored.model_id IS NOT NULL"""

MODEL_STALENESS = f"""
    SELECT *, coalesce(age_hours > 20, true) AS training_due FROM (
        SELECT city, count(model_id) AS n_models, max(created_at) AS last_trained_at,
               (epoch_us({AS_OF}) - epoch_us(max(created_at))) / 3600e6 AS age_hours
        FROM locations LEFT JOIN model_registry USING (city) GROUP BY city)"""

MODEL_LEADERBOARD = f"""
    SELECT city, horizon, entry_no::INT AS entry_no, model_id, e.model AS candidate,
           {expand_template(finite_or_null("e.@") + " AS @", _METRICS)}, coalesce(e.model = metrics.model, false) AS selected
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS entry_no
          FROM (SELECT *, if(len(all_models_comparison) > 0, all_models_comparison, [metrics]) AS entries
                FROM ({PRODUCTION_ENTRIES}) WHERE horizon IN (1, 2, 3) AND metrics IS NOT NULL))"""


def _model_inputs(features_sql: str) -> str:
    return f"""
        SELECT city, ts, horizon, model_id, intercept, feature, feature_no, weight,
               CASE feature {expand_template("WHEN '@' THEN @", NUMERIC_COLUMNS, " ")} END AS value
        FROM ({features_sql})
        JOIN (SELECT city, horizon, model_id, intercept, unnest(feature_names) AS feature, unnest(weights) AS weight,
                     generate_subscripts(weights, 1) AS feature_no
              FROM ({SERVING_MODELS})) USING (city)"""


def score_rows(features_sql: str) -> str:
    return f"""
        SELECT city, ts, horizon, model_id, intercept + sum(weight * coalesce(value, 0)) AS prediction,
               (count(*) - count(value))::INT AS n_defaulted
        FROM ({_model_inputs(features_sql)}) GROUP BY city, ts, horizon, model_id, intercept"""


BATCH_SCORING = score_rows(CURRENT_ROWS)

FORECAST_BACKTEST = f"""
    SELECT city, horizon, model_id, count(*) AS n_rows, {error_metrics("target", "prediction")},
           avg(prediction - target) AS bias, sqrt(avg((us_aqi - target) ** 2)) AS persistence_rmse
    FROM (SELECT *, [target_aqi_d1, target_aqi_d2, target_aqi_d3][horizon] AS target
          FROM ({BATCH_SCORING}) JOIN ({with_shifted_targets(CURRENT_ROWS)}) USING (city, ts))
    WHERE target IS NOT NULL AND us_aqi IS NOT NULL GROUP BY city, horizon, model_id"""

SHAPLEY_IMPORTANCE = f"""
    SELECT model_id, feature_no::INT AS feature_no, city, horizon, feature,
           if(avg(abs(contribution)) < 1e-9, 0, avg(abs(contribution))) AS importance
    FROM (SELECT *, weight * (coalesce(value, 0) - avg(coalesce(value, 0)) OVER (PARTITION BY model_id, feature_no))
                    AS contribution
          FROM ({_model_inputs(CURRENT_ROWS)}))
    GROUP BY ALL"""
