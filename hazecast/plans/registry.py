"""Query plans for training run evaluation, model registry management, batch scoring and backtesting."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import run_results
from hazecast.jobs.service import Service
from hazecast.models.serving import SavedModels, load_production
from hazecast.operators import forecast, registry, scoring
from hazecast.operators.history import city_histories
from hazecast.plans import SNAPSHOT_TIME
from hazecast.schemas import NUMERIC_COLUMNS
from hazecast.sources.tables import Tables


def register_model(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Register and promote each run's best model, then return the production entry per city and horizon."""
    tables = Tables(spark, data_dir)
    model_registry = (
        Service.temporary(spark).adopt(registry=tables.model_registry).registry
    )
    run_results.register_run_winners(tables.holdout_scores, model_registry, as_of)
    return registry.promotions(model_registry.read())


def production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each registered model is in production, is usable and is the latest for its city."""
    registry_df = Tables(spark, data_dir).model_registry
    return registry.model_states(SavedModels(registry_df).marked(registry_df))


def route_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly forecast's serving model for each city and horizon, flagging fallback models."""
    routes_df = forecast.route_models(
        load_production(Tables(spark, data_dir).model_registry).registry
    )
    return routes_df.selectExpr(
        "city", "horizon", "model_id", "model_horizon != horizon AS stands_in"
    )


def model_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report whether each configured city is due for training."""
    tables = Tables(spark, data_dir)
    return registry.check_staleness(tables.model_registry, tables.locations, as_of)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that each production model was selected from."""
    return registry.leaderboard(Tables(spark, data_dir).model_registry)


def _apply_to_history(tables: Tables, operator: Callable[..., DataFrame]) -> DataFrame:
    models, score_fn = load_production(tables.model_registry)
    return city_histories(tables.feature_store, NUMERIC_COLUMNS).apply(
        operator, models, score_fn
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature store row with each of its city's production models."""
    return _apply_to_history(Tables(spark, data_dir), scoring.score_history)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the production models against the actual AQI and compare them with a persistence baseline."""
    return _apply_to_history(Tables(spark, data_dir), scoring.backtest)


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley feature importance for each production model over its city's history."""
    tables = Tables(spark, data_dir)
    histories = city_histories(tables.feature_store, NUMERIC_COLUMNS)
    return histories.apply(scoring.shapley_importance, tables.model_registry)
