"""Derive the current state of the model registry from its history.

The registry is append-only. Promoting a model implicitly demotes its predecessor,
so an interrupted run cannot leave a city with a demoted model and no replacement.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    unix_micros,
    when,
    zeroifnull,
)

from hazecast.functions.clock import MICROS_PER_HOUR
from hazecast.operators.versions import latest_per_key
from hazecast.settings import HORIZONS, MAX_MODEL_AGE_HOURS

# `model_format` values for models with artifacts under `model_path`. Other entries store their weights inline.
PACKED_FOREST = "packed_forest"
SPARK_ML = "spark_ml"
# Never persisted: replaces either format above when the model's artifacts fail to load.
LOST = "lost"
# The `model_path` of an entry with inline weights or no saved model.
EMPTY_MODEL_PATH = ""

# The `city` value for pooled models, which are trained on all cities.
ALL_CITIES = "*"


def version_at(as_of: datetime) -> str:
    """Derive `model_version` from a training run's timestamp, so a rerun can detect its existing output."""
    return as_of.astimezone(UTC).strftime("%Y%m%dT%H%M%SZ")


def is_saved() -> Column:
    return coalesce(col("model_format").isin(PACKED_FOREST, SPARK_ML), lit(False))


def is_usable() -> Column:
    """Check whether an entry can score rows: it references a saved model or has complete linear coefficients."""
    has_coefficients = expr(
        """intercept IS NOT NULL AND array_size(feature_names) > 0
           AND array_size(weights) = array_size(feature_names) AND forall(weights, weight -> weight IS NOT NULL)"""
    )
    return is_saved() | coalesce(has_coefficients, lit(False))


def production_entries(registry: DataFrame) -> DataFrame:
    """Return the latest promotion per city and horizon. One with a null horizon supersedes all the city's earlier ones."""
    latest_promoted = latest_per_key(
        registry.where("promoted"), ["city", "horizon"], ["model_id"]
    )
    cutoff_model_id = F.max(expr("if(horizon IS NULL, model_id, NULL)")).over(
        Window.partitionBy("city")
    )
    with_cutoff = latest_promoted.withColumn("_replaced_all", cutoff_model_id)
    return with_cutoff.where("_replaced_all IS NULL OR model_id >= _replaced_all").drop(
        "_replaced_all"
    )


def serving_models(registry: DataFrame) -> DataFrame:
    """Return the usable production model per city and forecast horizon, with no fallback to older models."""
    return production_entries(registry).where(
        col("horizon").isin(*HORIZONS) & is_usable()
    )


def pooled_models(registry: DataFrame) -> DataFrame:
    """Return the production models trained on all cities, at most one per horizon."""
    return serving_models(
        registry.where((col("city") == ALL_CITIES) & (col("model_format") == SPARK_ML))
    )


def _city_horizons(locations: DataFrame) -> DataFrame:
    return locations.select("city", explode(lit(list(HORIZONS))).alias("horizon"))


def expand_to_cities(pooled: DataFrame, locations: DataFrame) -> DataFrame:
    """Replicate a small set of pooled entries (at most one per horizon and day) for every city in `locations`."""
    return _city_horizons(locations).join(broadcast(pooled.drop("city")), "horizon")


def with_pooled_models(registry: DataFrame, locations: DataFrame) -> DataFrame:
    """Union the listed cities' entries with per-city copies of the pooled models, so the latest promotion wins."""
    return registry.join(locations, "city", "left_semi").unionByName(
        expand_to_cities(pooled_models(registry), locations)
    )


def model_health(registry: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the production model and its status (`ok`, `lost` or `missing`) for each listed city and horizon."""
    status = when(is_usable(), "ok").otherwise("lost")
    production = production_entries(registry).select(
        "city", "horizon", "model_id", status.alias("status")
    )
    return (
        _city_horizons(locations)
        .join(production, ["city", "horizon"], "left")
        .fillna({"status": "missing"})
    )


def model_states(registry: DataFrame) -> DataFrame:
    """Flag whether each entry is in production, is usable, and is the newest for its city."""
    entries_by_flag = {
        "production": production_entries(registry),
        "newest": latest_per_key(registry, ["city"], ["created_at", "model_id"]),
    }
    states = registry.select("model_id", "city", "horizon", is_usable().alias("usable"))
    for name, entries in entries_by_flag.items():
        states = states.join(
            entries.select("model_id", lit(True).alias(name)), "model_id", "left"
        )
    return states.fillna(False, list(entries_by_flag)).select(
        "model_id", "city", "horizon", "production", "usable", "newest"
    )


def check_staleness(
    registry: DataFrame,
    locations: DataFrame,
    as_of: datetime,
    max_age_hours: float = MAX_MODEL_AGE_HOURS,
) -> DataFrame:
    """Flag listed cities whose latest model is missing, undated or stale. Pooled models count for every city."""
    models = registry.unionByName(expand_to_cities(pooled_models(registry), locations))
    training_stats = models.groupBy("city").agg(
        count("*").alias("n_models"), F.max("created_at").alias("last_trained_at")
    )
    age_hours = (
        unix_micros(lit(as_of)) - unix_micros("last_trained_at")
    ) / MICROS_PER_HOUR
    staleness_columns = {
        "n_models": zeroifnull("n_models"),
        "age_hours": age_hours,
        "training_due": age_hours.isNull() | (age_hours > max_age_hours),
    }
    return (
        locations.select("city")
        .join(training_stats, "city", "left")
        .withColumns(staleness_columns)
    )


def leaderboard(registry: DataFrame) -> DataFrame:
    """List the recorded candidates and metrics for each production model, flagging the selected candidate."""
    models = production_entries(registry).where(
        col("horizon").isin(*HORIZONS) & col("metrics").isNotNull()
    )
    candidates = expr(
        "if(array_size(all_models_comparison) > 0, all_models_comparison, array(metrics))"
    )
    return models.select(
        "*", posexplode(candidates).alias("place", "entry")
    ).selectExpr(
        "city",
        "horizon",
        "place + 1 AS entry_no",
        "model_id",
        "entry.model AS candidate",
        "entry.rmse",
        "entry.mae",
        "entry.r2",
        "coalesce(entry.model = metrics.model, false) AS selected",
    )


def promotions(registry: DataFrame) -> DataFrame:
    """Return the production entry per city and horizon and, if a run created it, the pre-existing model it replaced."""
    keys = ["city", "horizon"]
    preexisting_models = production_entries(
        registry.where("run_id IS NULL")
    ).selectExpr(*keys, "model_id AS earlier_id")
    version_counts = registry.groupBy(*keys).agg(count("*").alias("n_versions"))
    return (
        production_entries(registry)
        .join(version_counts, keys)
        .join(preexisting_models, keys, "left")
        .selectExpr(
            *keys,
            "run_id",
            "if(run_id IS NULL, model_id, NULL) AS model_id",
            "metrics.model AS candidate",
            "metrics.rmse",
            "if(run_id IS NULL, NULL, earlier_id) AS replaced_model_id",
            "n_versions",
        )
    )
