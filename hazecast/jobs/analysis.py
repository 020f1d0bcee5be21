"""Jobs that write exploratory and diagnostic reports on the feature store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.concurrency import run_concurrently
from hazecast.operators import diagnostics, profiling
from hazecast.operators.history import city_histories
from hazecast.operators.training_data import TRAINING_COLUMNS, with_labels
from hazecast.schemas import NUMERIC_COLUMNS
from hazecast.sources import reports
from hazecast.sources.workspace import materialize


def explore(store: DataFrame, folder: str) -> DataFrame:
    """Write each city's summary, correlations, AQI histogram and AQI series, and return the unrounded summary."""

    def write_summary() -> DataFrame:
        summary = materialize(histories.apply(profiling.summary), "summary")
        rounded = summary.withColumns(
            {name: F.round(name, 2) for name in profiling.STATISTICS}
        )
        reports.publish(rounded, f"{folder}/summary", "csv", order=["city", "feature"])
        return summary

    def write_correlations() -> None:
        correlations = histories.apply(profiling.aqi_correlations).sortWithinPartitions(
            "city", "strength_rank"
        )
        reports.publish(correlations, f"{folder}/correlations", "csv")

    def write_histogram() -> None:
        reports.publish(
            histories.apply(profiling.aqi_histogram), f"{folder}/histogram", "parquet"
        )

    def write_series() -> None:
        reports.publish(
            histories.map(profiling.aqi_series).rows,
            f"{folder}/series",
            "parquet",
            order=["city", "ts"],
        )

    with city_histories(store, NUMERIC_COLUMNS).shared() as histories:
        return run_concurrently(
            store.sparkSession,
            [write_summary, write_correlations, write_histogram, write_series],
        )[0]


def diagnose(store: DataFrame, locations: DataFrame, folder: str) -> DataFrame:
    """Write the distribution profile and the leakage audit, and return one diagnostics row per city in the store.

    If a city has too little data for one check, the other checks still run.
    """
    spark = store.sparkSession

    def write_profile() -> None:
        reports.publish(
            histories.apply(diagnostics.distribution_profile),
            f"{folder}/distribution",
            "parquet",
        )

    def write_audit() -> DataFrame:
        audit = histories.apply(diagnostics.leakage_audit)
        reports.publish(audit, f"{folder}/leakage", "parquet")
        return reports.read(spark, f"{folder}/leakage", "parquet", audit.schema)

    def get_latest_readings() -> DataFrame:
        return materialize(
            histories.apply(diagnostics.latest_readings), "latest-readings"
        )

    with city_histories(store, TRAINING_COLUMNS).map(with_labels).shared() as histories:
        _, audit, latest_readings = run_concurrently(
            spark, [write_profile, write_audit, get_latest_readings]
        )
    return diagnostics.build_diagnostics(latest_readings, audit, locations)
