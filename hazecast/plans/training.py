"""Model training, comparison, persistence and explanation, plus pipelines that combine loading and training."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from hazecast.functions.numbers import zero_if_below
from hazecast.jobs import city_training, pooled_training, refreshing, repairing, tuning
from hazecast.jobs.service import Service
from hazecast.models import autoregression, candidates, pooled, recurrent, serving
from hazecast.operators.forecast import three_day_forecast
from hazecast.operators.history import latest_rows
from hazecast.operators.registry import SPARK_ML, check_staleness
from hazecast.operators.training_data import MODEL_KEY, pooled_matrix, training_matrix
from hazecast.plans import SNAPSHOT_TIME
from hazecast.schemas import FEATURES
from hazecast.settings import HORIZONS
from hazecast.sources.tables import Tables
from hazecast.sources.workspace import materialize

WEEKLY_CUTOFFS = tuple(
    datetime(2024, 2, 22, tzinfo=UTC) + timedelta(weeks=week) for week in range(5)
)

_NEGLIGIBLE_WEIGHT = 1e-8


def _fit_and_predict(
    tables: Tables, fit: Callable[[DataFrame], dict[int, PipelineModel]]
) -> DataFrame:
    df = pooled.prepare_rows(tables.feature_store)
    models = fit(df.where("split = 'train'"))
    predictions = pooled.predict_by_horizon(
        df.where(col("horizon").isin(list(models))), models
    )
    return predictions.select(*MODEL_KEY, "ts", "label", "split", "prediction")


def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge baseline per horizon across all cities and return train and test predictions."""
    return _fit_and_predict(Tables(spark, data_dir), pooled.fit_linear_models)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per horizon across all cities and return train and test predictions."""
    tables = Tables(spark, data_dir)
    return _fit_and_predict(
        tables,
        lambda train_df: pooled.fit_each_horizon(
            train_df, candidates.fit_random_forest
        ),
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees per horizon across all cities and return train and test predictions."""
    tables = Tables(spark, data_dir)
    return _fit_and_predict(
        tables,
        lambda train_df: pooled.fit_each_horizon(
            train_df, candidates.fit_boosted_trees
        ),
    )


def train_recurrent_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a recurrent network per horizon across all cities and return train and test predictions."""
    tables = Tables(spark, data_dir)
    return _fit_and_predict(
        tables,
        lambda train_df: pooled.fit_each_horizon(
            train_df, recurrent.fit_recurrent_network
        ),
    )


def train_ridge_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model per city and horizon and return its coefficients and intercept."""
    models = city_training.fit_linear_models(
        training_matrix(Tables(spark, data_dir).feature_store).rows
    )
    terms = map_from_arrays(
        array_append("feature_names", "intercept"),
        array_append("weights", col("intercept")),
    )
    weights_df = models.select(
        *MODEL_KEY,
        explode(terms).alias("term", "weight"),
        col("n_train").alias("n_rows"),
    )
    return weights_df.withColumn(
        "weight", zero_if_below(col("weight"), _NEGLIGIBLE_WEIGHT)
    )


def train_all_horizons(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Run daily training across all cities: fit three candidates per horizon, then save and promote the best."""
    service = Service.temporary(spark)
    store = Tables(spark, data_dir).feature_store
    output_dir = service.path("pooled")
    return pooled_training.train_pooled_models(
        store, service.registry, output_dir, as_of, horizons=horizons
    )


def train_best_per_city(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Run daily training per city: fit two candidates per horizon, then save and promote the better one."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(registry=tables.model_registry)
    store = tables.feature_store
    output_dir = service.path("city_models")
    return city_training.train_city_models(
        store, service.registry, output_dir, as_of, horizons=horizons
    )


def repair_production_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Retrain missing or unusable production models and report before/after status per configured city and horizon."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(registry=tables.model_registry)
    return repairing.repair_models(
        service, tables.feature_store, tables.locations, as_of, horizons
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run daily training across all cities and return each city's hourly forecast from the best models."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(registry=tables.model_registry)
    hourly_forecasts = refreshing.train_and_serve(
        service, tables.feature_store, tables.locations, as_of
    )
    is_pooled_model = col("model_format").eqNullSafe(SPARK_ML)
    return hourly_forecasts.select(
        "city",
        "ts",
        "horizon",
        "model_horizon",
        when(~is_pooled_model, col("model_id")).alias("model_id"),
        when(is_pooled_model, col("metrics.model")).alias("candidate"),
        when(is_pooled_model, col("metrics.rmse")).alias("rmse"),
        "raw_aqi",
        "aqi_predicted",
    )


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four ridge penalties and three forest depths per horizon using out-of-time validation."""
    return tuning.tune(
        Tables(spark, data_dir).feature_store, Service.temporary(spark).path("tuning")
    )


def model_round_trip(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score each city's latest row with each horizon's linear model, before and after a save/load round trip."""
    store = Tables(spark, data_dir).feature_store
    service = Service.temporary(spark)
    fitted_models = pooled.fit_linear_models(pooled_matrix(store))
    for horizon, model in fitted_models.items():
        saved = pooled_training.save(
            spark, horizon, "Ridge", model, service.path("pooled/models"), as_of
        )
        pooled_training.promote(saved, service.registry, as_of)
    loaded_models = serving.load_pooled_models(service.registry.read())

    latest_df = materialize(
        latest_rows(store).select("city", "ts", *FEATURES), "latest-rows"
    )
    df = latest_df.withColumn("horizon", explode(lit(list(HORIZONS))))
    for output_col, models in {
        "fitted_prediction": fitted_models,
        "loaded_prediction": loaded_models,
    }.items():
        df = pooled.predict_by_horizon(df, models).withColumnRenamed(
            "prediction", output_col
        )
    feature_name_exprs = (
        when(col("horizon") == horizon, ",".join(candidates.feature_names(model)))
        for horizon, model in loaded_models.items()
    )
    feature_names = coalesce(*feature_name_exprs, lit(None).cast("string")).alias(
        "feature_names"
    )
    return df.select(
        *MODEL_KEY, "ts", feature_names, "fitted_prediction", "loaded_prediction"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for each horizon's linear model and random forest."""
    df = pooled.prepare_rows(Tables(spark, data_dir).feature_store)
    models = {
        "Ridge": pooled.fit_linear_models(df),
        "RandomForest": pooled.fit_each_horizon(df, candidates.fit_random_forest),
    }
    service = Service.temporary(spark)
    save_model = partial(
        pooled_training.save, spark, folder=service.path("models"), as_of=SNAPSHOT_TIME
    )
    saved = [
        save_model(horizon, name, model)
        for name, fitted in models.items()
        for horizon, model in fitted.items()
    ]
    importances = pooled_training.publish_importances(
        spark, saved, service.path("importances")
    )
    exploded_df = importances.select(
        "horizon", "model", explode("importances").alias("feature", "importance")
    )
    pivoted_df = (
        exploded_df.groupBy("horizon", "feature")
        .pivot("model", list(models))
        .max("importance")
    )
    return pivoted_df.select(
        "horizon",
        "feature",
        zero_if_below(col("Ridge"), _NEGLIGIBLE_WEIGHT).alias("ridge_importance"),
        col("RandomForest").alias("forest_importance"),
    )


def temporal_cross_validation(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Estimate out-of-sample error by refitting the linear model weekly and testing on the following week."""
    return pooled.cross_validate(
        pooled.prepare_rows(Tables(spark, data_dir).feature_store), cutoffs
    )


def recursive_hourly_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Recursively forecast each city's AQI for the 72 hours after its last observation."""
    return autoregression.forecast_recursively(
        Tables(spark, data_dir).feature_store, as_of
    )


def master_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill cities with insufficient history, load today's payloads, retrain stale models, and report per city."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(
        tables.feature_store, tables.model_registry
    )
    return refreshing.refresh_all(service, tables.raw_payloads, tables.locations, as_of)


def retrain_and_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retrain stale city models and return three-day forecasts from the best candidates, including random forests."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(registry=tables.model_registry)
    stale_cities = check_staleness(
        tables.model_registry, tables.locations, as_of
    ).where("training_due")
    refreshing.retrain(service, tables.feature_store, stale_cities, as_of)
    models, score_fn = serving.load_production(service.registry.read())
    daily_forecasts = three_day_forecast(
        tables.feature_store, models, tables.locations, score_fn
    )
    return daily_forecasts.selectExpr(
        *MODEL_KEY,
        "ts",
        "metrics.model AS candidate",
        "n_train IS NOT NULL AS retrained",
        "current_aqi",
        "raw_aqi",
        "forecast_aqi",
    )


def cold_start_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Bootstrap a new store and registry from the raw payloads and return three-day forecasts."""
    tables = Tables(spark, data_dir)
    forecasts = refreshing.cold_start(
        Service.temporary(spark), tables.raw_payloads, tables.locations, as_of
    )
    return forecasts.fillna({"n_train": 0}).select(
        *MODEL_KEY,
        "n_train",
        "label_source",
        "ts",
        "current_aqi",
        "raw_aqi",
        "forecast_aqi",
    )
