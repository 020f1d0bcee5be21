"""Exploratory analysis of the feature store and diagnostics for implausible forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import analysis
from hazecast.jobs.service import Service
from hazecast.operators import diagnostics, profiling
from hazecast.operators.forecast import three_day_forecast
from hazecast.operators.history import city_histories, pooled_rows, with_smoothed
from hazecast.operators.labels import with_shifted_targets
from hazecast.operators.training_data import TRAINING_COLUMNS, with_labels
from hazecast.plans import SNAPSHOT_DAY
from hazecast.schemas import NUMERIC_COLUMNS
from hazecast.sources.tables import Tables


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each city's AQI series, histogram, correlations and summary statistics, and return the statistics."""
    return analysis.explore(
        Tables(spark, data_dir).feature_store,
        Service.temporary(spark).path("exploration"),
    )


def aqi_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each city's AQI chart, numbered in time order."""
    histories = city_histories(Tables(spark, data_dir).feature_store, ["us_aqi"])
    return (
        histories.map(profiling.aqi_series)
        .map(lambda points: points.numbered("point_no"))
        .rows
    )


def aqi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's AQI histogram with 30 equal-width bins."""
    return city_histories(Tables(spark, data_dir).feature_store, ["us_aqi"]).apply(
        profiling.aqi_histogram
    )


def aqi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's numeric columns by absolute correlation with the AQI."""
    return city_histories(Tables(spark, data_dir).feature_store, NUMERIC_COLUMNS).apply(
        profiling.aqi_correlations
    )


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column over all cities, with approximate quartiles and distinct counts."""
    return profiling.pooled_profile(pooled_rows(Tables(spark, data_dir).feature_store))


def suppress_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove one-hour spikes from each city's AQI series with a centred three-row rolling median."""
    histories = city_histories(Tables(spark, data_dir).feature_store, ["us_aqi"])
    return histories.map(with_smoothed, "us_aqi", "smoothed_aqi").rows


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each city's AQI, PM2.5 and training labels to detect inflated or missing data."""
    histories = city_histories(
        Tables(spark, data_dir).feature_store, diagnostics.PROFILED_MEASURES
    )
    return histories.map(with_shifted_targets).apply(diagnostics.distribution_profile)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that may leak the one-day label."""
    histories = city_histories(Tables(spark, data_dir).feature_store, TRAINING_COLUMNS)
    return histories.map(with_labels).apply(diagnostics.leakage_audit)


def diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all diagnostic checks and return one row of findings per city in the feature store."""
    tables = Tables(spark, data_dir)
    return analysis.diagnose(
        tables.feature_store,
        tables.locations,
        Service.temporary(spark).path("diagnostics"),
    )


def reconcile_sources(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compare each listed city's latest stored AQI and one-day prediction with the provider's mean for `day`."""
    tables = Tables(spark, data_dir)
    forecasts = three_day_forecast(
        tables.feature_store, tables.model_registry, tables.locations
    )
    return diagnostics.reconcile(
        tables.columnar_fetches, forecasts, tables.locations, day
    )
