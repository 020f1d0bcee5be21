"""Score feature rows with registered models, backtest the models and compute feature importance."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, element_at, expr, posexplode

from hazecast.functions.numbers import finite_or_null, zero_if_below
from hazecast.functions.statistics import error_metrics, rmse
from hazecast.operators.labels import with_shifted_targets
from hazecast.operators.registry import is_saved, serving_models
from hazecast.operators.series import Series
from hazecast.schemas import NUMERIC_COLUMNS, STORE_KEY, TARGETS

# Adds `prediction` to feature rows joined to their model. If a model's rows might not fit
# in one task, they include `CHUNK_COLUMN` to split them into chunks.
Scorer = Callable[[DataFrame], DataFrame]
CHUNK_COLUMN = "piece"

_COLUMN_NAMES = f"array({', '.join(map(repr, NUMERIC_COLUMNS))})"
_WEIGHT = "aggregate(zip_with(feature_names, weights, (f, w) -> if(f = name, w, 0D)), 0D, (a, b) -> a + b)"

# Registry columns needed for scoring. Weights are aligned to the store's numeric columns, so feature names are
# matched once per model rather than once per row. `column_uses` counts each column's occurrences in `feature_names`.
# Features with no matching column always default to 0, so they are omitted.
MODEL_COLUMNS = (
    "model_id",
    "horizon AS model_horizon",
    "model_format",
    "model_path",
    "metrics",
    "label_source",
    "n_train",
    "intercept",
    "array_size(feature_names) AS n_features",
    f"transform({_COLUMN_NAMES}, name -> {_WEIGHT}) AS column_weights",
    f"transform({_COLUMN_NAMES}, name -> array_size(filter(feature_names, f -> f = name))) AS column_uses",
)


def aligned_models(registry: DataFrame) -> DataFrame:
    """Return the serving model per city and horizon, with weights aligned for joining to feature rows."""
    return serving_models(registry).selectExpr("city", "horizon", *MODEL_COLUMNS)


def with_linear_prediction(routed: DataFrame) -> DataFrame:
    """Add `prediction` to rows joined to their aligned model. Null features default to 0; rows without a model get null."""
    terms = (
        f"coalesce({name}, 0) * column_weights[{i}]"
        for i, name in enumerate(NUMERIC_COLUMNS)
    )
    scored = routed.withColumn("prediction", expr(" + ".join(["intercept", *terms])))
    return scored.withColumn("prediction", finite_or_null(col("prediction")))


def _n_defaulted() -> Column:
    non_null_counts = (
        f"if({name} IS NULL, 0, column_uses[{i}])"
        for i, name in enumerate(NUMERIC_COLUMNS)
    )
    return expr(" - ".join(["n_features", *non_null_counts]))


def _score_history(history: Series, registry: DataFrame, score: Scorer) -> DataFrame:
    return score(
        history.in_pieces(CHUNK_COLUMN).join(aligned_models(registry), "inner").rows
    )


def score_history(history: Series, registry: DataFrame, score: Scorer) -> DataFrame:
    """Score every stored row with each of its city's models, and count the features that defaulted to 0."""
    scored = _score_history(history, registry, score)
    return scored.select(
        *STORE_KEY,
        "horizon",
        "model_id",
        "prediction",
        _n_defaulted().alias("n_defaulted"),
    )


def backtest(history: Series, registry: DataFrame, score: Scorer) -> DataFrame:
    """Evaluate each model over the full history against a persistence baseline that predicts the current AQI."""
    scored = _score_history(with_shifted_targets(history), registry, score)
    labelled = scored.withColumn("target", element_at(array(*TARGETS), col("horizon")))
    target = col("target")
    prediction = col("prediction")
    return (
        labelled.where("target IS NOT NULL AND us_aqi IS NOT NULL")
        .groupBy("city", "horizon", "model_id")
        .agg(
            count("*").alias("n_rows"),
            *error_metrics(target, prediction),
            avg(prediction - target).alias("bias"),
            rmse(target, col("us_aqi")).alias("persistence_rmse"),
        )
    )


def shapley_importance(history: Series, registry: DataFrame) -> DataFrame:
    """Compute the mean absolute Shapley value per linear model and feature over the city's history.

    This equals the absolute weight times the feature's mean absolute deviation,
    so the history is aggregated to one row per city before it is joined to the models.
    """
    with_means = history.with_totals(
        {f"_mean_{name}": expr(f"avg(coalesce({name}, 0))") for name in NUMERIC_COLUMNS}
    )
    map_args = ", ".join(
        f"'{name}', avg(abs(coalesce({name}, 0) - _mean_{name}))"
        for name in NUMERIC_COLUMNS
    )
    deviations = with_means.rows.groupBy("city").agg(
        expr(f"map({map_args}) AS deviation")
    )
    model_features = deviations.join(
        serving_models(registry).where(~is_saved()), "city"
    ).select("*", posexplode("feature_names").alias("at", "feature"))
    importance = expr(
        "abs(weights[at]) * coalesce(try_element_at(deviation, feature), 0D)"
    )
    return model_features.select(
        "model_id",
        (col("at") + 1).alias("feature_no"),
        "city",
        "horizon",
        "feature",
        zero_if_below(importance, 1e-9).alias("importance"),
    )
