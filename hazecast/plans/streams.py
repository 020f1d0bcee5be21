"""Streaming jobs run against a table replayed in micro-batches. Each returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.service import Service
from hazecast.schemas import STORE_KEY, STORE_VERSION, VALUE_COLUMNS
from hazecast.sources.tables import Tables
from hazecast.streaming.alerts import LiveForecasts
from hazecast.streaming.features import apply_revisions, ingest_payloads
from hazecast.streaming.landing import catch_up, replay_table
from hazecast.streaming.means import DailyMeans, RollingMeans


def stream_feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from a stream of payloads, including the id of each row's latest payload."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark)
    payload_stream = replay_table(
        tables.raw_payloads, service.path("landing"), ["payload_id"]
    )
    catch_up(
        ingest_payloads(
            payload_stream, service.loader(tables.locations), service.path("checkpoint")
        )
    )
    return service.store.current().selectExpr(
        *STORE_KEY, *VALUE_COLUMNS, "update_id AS payload_id"
    )


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of late, duplicate and out-of-order partial updates into the store."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    update_stream = replay_table(
        tables.feature_updates, service.path("landing"), ["update_id"]
    )
    catch_up(apply_revisions(update_stream, service.store, service.path("checkpoint")))
    return service.store.current().selectExpr(
        *STORE_KEY, *VALUE_COLUMNS, "written_at AS revised_at"
    )


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh three-day forecasts and alerts as feature rows arrive."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark)
    feature_stream = replay_table(
        tables.feature_store, service.path("landing"), ["row_id"]
    )
    forecaster = LiveForecasts(spark, service.path("live"))
    catch_up(
        forecaster.follow(
            feature_stream, lambda: tables.model_registry, tables.locations
        )
    )
    return forecaster.forecasts.current().select(
        "city", "horizon", "ts", "row_id", "forecast_aqi", "alert_level"
    )


def stream_model_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh three-day forecasts and alerts as both feature rows and registry entries arrive."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark)
    feature_stream = replay_table(
        tables.feature_store, service.path("landing/features"), ["row_id"]
    )
    registry_stream = replay_table(
        tables.model_registry, service.path("landing/models"), ["model_id"], batches=4
    )
    forecaster = LiveForecasts(spark, service.path("live"))
    catch_up(
        forecaster.follow_with_promotions(
            feature_stream, registry_stream, tables.locations
        )
    )
    return forecaster.forecasts.current().drop("batch_id")


def _run_streaming_aggregate(
    agg_cls: type[DailyMeans | RollingMeans], spark: SparkSession, data_dir: str
) -> DataFrame:
    service = Service.temporary(spark)
    readings = Tables(spark, data_dir).feature_store.select(
        *STORE_KEY, *STORE_VERSION, "us_aqi"
    )
    aggregator = agg_cls(spark, service.path("means"))
    catch_up(
        aggregator.follow(replay_table(readings, service.path("landing"), ["row_id"]))
    )
    return aggregator.read()


def stream_daily_mean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean and peak AQI, updating them as readings are revised."""
    return _run_streaming_aggregate(DailyMeans, spark, data_dir)


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's 24-hour rolling mean AQI on the hour, updating it as readings are revised."""
    return _run_streaming_aggregate(RollingMeans, spark, data_dir)
