"""Jobs that publish forecasts as JSON documents, a CSV report and alerts, and that replay historical forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazecast import schemas
from hazecast.jobs.service import Service
from hazecast.models.serving import SavedModels, has_saved_models
from hazecast.operators import dashboard, forecast, standing
from hazecast.operators.history import recent_versions
from hazecast.operators.registry import ALL_CITIES, expand_to_cities
from hazecast.operators.scoring import with_linear_prediction
from hazecast.settings import HORIZONS
from hazecast.sources import reports
from hazecast.sources.logs import AlertLog
from hazecast.sources.workspace import intermediate_tables, materialize

_DAYS = [f"day_{day}" for day in HORIZONS]

DOCUMENT_SCHEMA = f"""
    city STRING,
    forecast STRUCT<{schemas.columns_ddl(_DAYS, "DOUBLE")}>,
    alerts ARRAY<STRUCT<day INT, aqi DOUBLE, level STRING>>,
    model_metrics STRUCT<{schemas.columns_ddl(_DAYS, schemas.METRICS_TYPE)}>,
    error STRING"""

REPORT_SCHEMA = """
    city STRING, line_no INT, local_date DATE, day_name STRING, local_time STRING,
    aqi DOUBLE, category STRING, advice_level INT, advice STRING"""


def log_hazardous_alerts(
    alerts: DataFrame, alert_log: AlertLog, as_of: datetime
) -> None:
    """Log a run's hazardous alerts idempotently: a rerun with the same `as_of` appends only missing entries."""
    alert_log.append_missing(forecast.to_alert_log_entries(alerts, lit(as_of)))


def publish_documents(
    three_day: DataFrame,
    locations: DataFrame,
    folder: str,
    alert_log: AlertLog,
    as_of: datetime,
) -> DataFrame:
    """Write one JSON forecast per city in `locations`, log the published alerts, and return the documents."""
    reports.publish(forecast.documents(three_day, locations), folder, "json")
    documents = reports.read(three_day.sparkSession, folder, "json", DOCUMENT_SCHEMA)
    published_alerts = documents.selectExpr(
        "city", "inline(alerts) AS (horizon, aqi, alert_level)"
    )
    log_hazardous_alerts(published_alerts, alert_log, as_of)
    return documents


def publish_report(hourly: DataFrame, folder: str) -> DataFrame:
    """Write the hourly forecast as CSV and read it back.

    Line numbering already co-locates each city's rows, so sorting within partitions is enough.
    """
    reports.publish(
        dashboard.report_lines(hourly).sortWithinPartitions("city", "line_no"),
        folder,
        "csv",
    )
    return reports.read(hourly.sparkSession, folder, "csv", REPORT_SCHEMA).fillna(
        {"city": ""}
    )


def publish_all(service: Service, locations: DataFrame, as_of: datetime) -> None:
    """Publish all front-end outputs from the service's feature store and models."""
    with intermediate_tables("publishing") as write_intermediate:
        # The outputs only need recent data, so materialize it to scan the full history only once.
        store = write_intermediate(recent_versions(service.store.versions()))
        models, score = service.load_models(locations)
        models = write_intermediate(models)
        three_day = forecast.three_day_forecast(store, models, locations, score)
        publish_documents(
            three_day, locations, service.path("forecasts"), service.alert_log, as_of
        )
        hourly = write_intermediate(
            forecast.hourly_forecast(store, models, locations, as_of, score)
        )
        recent = dashboard.recent_rows(store)
        publish_report(hourly, service.path("report"))
        reports.publish(
            dashboard.build_snapshot(recent, hourly, models, locations),
            service.path("dashboard"),
            "parquet",
        )
        reports.publish(
            dashboard.timeline(recent, hourly, locations),
            service.path("timeline"),
            "parquet",
        )


def replay(
    store: DataFrame,
    registry: DataFrame,
    locations: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Replay daily forecasts from `start` to `end`, using the per-city or pooled models in production at the time.

    Only models that served a city in `locations` in that range are loaded. One that fails to load yields no forecast.
    """
    if not has_saved_models(registry):
        return standing.replay_forecasts(
            store, registry, locations, start, end, with_linear_prediction
        )
    pooled = standing.in_production_between(
        registry.where(col("city") == ALL_CITIES), start, end
    )
    entries = registry.join(locations, "city", "left_semi").unionByName(
        expand_to_cities(pooled, locations)
    )
    served_entries = materialize(
        standing.in_production_between(entries, start, end), "served-models"
    )
    saved_models = SavedModels(served_entries)
    return standing.replay_forecasts(
        store,
        saved_models.marked(served_entries),
        locations,
        start,
        end,
        saved_models.score,
    )
