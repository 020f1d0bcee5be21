"""Diagnostics for implausible forecasts: inflated values, target leakage, constant labels and source mismatches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    var_pop,
    when,
)

from hazecast.functions.aqi import pm25_aqi
from hazecast.functions.calibration import damped_calibrated
from hazecast.functions.numbers import array_mean, zero_if_below
from hazecast.functions.statistics import correlation
from hazecast.operators.cities import with_settings
from hazecast.operators.fetches import latest_successful_fetches
from hazecast.operators.profiling import describe, unpivot_features
from hazecast.operators.series import Series
from hazecast.operators.training_data import MODEL_KEY, prepare
from hazecast.schemas import FALLBACK_FEATURES, TARGETS
from hazecast.settings import CONSTANT_VARIANCE_THRESHOLD

PROFILED_MEASURES = ("us_aqi", "pm2_5", *TARGETS)

SUSPECT_CORRELATION = 0.8
# A correlation computed from this many rows or fewer is not meaningful.
CORRELATION_ROW_THRESHOLD = 10
# Stored and provider AQI match when their absolute difference is below this tolerance.
AQI_MATCH_TOLERANCE = 20


def distribution_profile(labelled: Series) -> DataFrame:
    """Compute summary statistics of AQI, PM2.5 and the three shifted targets for each city with US AQI data."""
    is_aqi = col("feature") == "us_aqi"
    has_aqi = bool_or(is_aqi & (col("n_values") > 0)).over(Window.partitionBy("city"))
    stats = describe(labelled, PROFILED_MEASURES).withColumn("has_aqi", has_aqi)
    return stats.where("has_aqi").select(
        "city",
        col("feature").alias("measure"),
        "n_rows",
        col("n_values").alias("n_valid"),
        "min_value",
        "max_value",
        "mean_value",
        col("p50").alias("median_value"),
        when(is_aqi, col("std_value")).alias("std_value"),
    )


def leakage_audit(labelled: Series) -> DataFrame:
    """Correlate each feature with the one-day label, flagging `us_aqi` and highly correlated features as suspect."""
    inputs = unpivot_features(
        prepare(labelled, horizons=[1]).rows,
        ["city", "label_source", "label"],
        FALLBACK_FEATURES,
    )
    label_corr = when(
        count("*") > CORRELATION_ROW_THRESHOLD, correlation(col("value"), col("label"))
    )
    is_suspect = (col("feature") == "us_aqi") | (
        F.abs("correlation") > SUSPECT_CORRELATION
    )
    return (
        inputs.where("value IS NOT NULL")
        .groupBy("city", "feature", "label_source")
        .agg(count("*").alias("n_rows"), label_corr.alias("correlation"))
        .withColumn("suspect", coalesce(is_suspect, lit(False)))
    )


def label_variance(training_matrix: DataFrame) -> DataFrame:
    """Compute label variance per city and horizon, flagging constant labels, which a model cannot learn from."""
    variance = var_pop("label")
    return training_matrix.groupBy(*MODEL_KEY, "label_source").agg(
        count("*").alias("n_rows"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        zero_if_below(variance, CONSTANT_VARIANCE_THRESHOLD).alias("label_variance"),
        (variance < CONSTANT_VARIANCE_THRESHOLD).alias("no_variance"),
    )


def latest_readings(history: Series) -> DataFrame:
    """Return each city's row count, non-null US AQI count, and PM2.5 and US AQI at its latest timestamp."""
    return history.rows.groupBy("city").agg(
        count("*").alias("n_rows"),
        count("us_aqi").alias("n_valid_aqi"),
        F.max("ts").alias("ts"),
        *(max_by(name, "ts").alias(name) for name in ("pm2_5", "us_aqi")),
    )


def build_diagnostics(
    latest: DataFrame, audit: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report each city's suspect feature count, latest AQI, AQI recomputed from PM2.5, and calibration effect."""
    suspect_counts = audit.groupBy("city").agg(
        count_if("suspect").cast("int").alias("n_suspect_features")
    )
    cities = latest.join(suspect_counts, "city", "left").fillna(
        {"n_suspect_features": 0}
    )
    stored_aqi = col("us_aqi")
    calibrated_aqi = damped_calibrated(stored_aqi, col("calibration_level"))
    return with_settings(
        cities, locations, "reference_aqi", "calibration_level"
    ).select(
        "city",
        "n_rows",
        "n_valid_aqi",
        "n_suspect_features",
        "ts",
        "pm2_5",
        pm25_aqi(col("pm2_5")).alias("recomputed_aqi"),
        stored_aqi.alias("stored_aqi"),
        calibrated_aqi.alias("calibrated_aqi"),
        (calibrated_aqi - stored_aqi).alias("calibration_change"),
        F.abs(calibrated_aqi - col("reference_aqi")).alias("reference_gap"),
    )


def reconcile(
    columnar_fetches: DataFrame,
    daily_forecast: DataFrame,
    locations: DataFrame,
    day: date,
) -> DataFrame:
    """Compare each configured city's latest stored AQI and raw one-day prediction with the provider's daily mean."""
    provider_aqi = when(array_size("air.time") > 0, array_mean(col("air.us_aqi")))
    responses = columnar_fetches.where(col("fetch_date") == day).withColumn(
        "provider_aqi", provider_aqi
    )
    predictions = daily_forecast.where("horizon = 1").selectExpr(
        "city", "us_aqi AS stored_aqi", "raw_aqi AS day1_aqi"
    )
    return (
        locations.select("city")
        .join(
            latest_successful_fetches(responses).select("city", "provider_aqi"),
            "city",
            "left",
        )
        .join(predictions, "city", "left")
        .selectExpr(
            "city",
            "provider_aqi",
            "stored_aqi",
            "abs(stored_aqi - provider_aqi) AS stored_gap",
            f"abs(stored_aqi - provider_aqi) < {AQI_MATCH_TOLERANCE} AS is_match",
            "day1_aqi",
            "abs(day1_aqi - provider_aqi) AS day1_gap",
        )
    )
