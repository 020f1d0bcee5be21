"""Query plans for forecasts, alerts, reports and dashboard metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.functions import aqi, calibration
from hazecast.jobs import publishing
from hazecast.jobs.service import Service
from hazecast.models.serving import load_production
from hazecast.operators import dashboard, forecast, history
from hazecast.operators.cities import history_with_settings
from hazecast.plans import SNAPSHOT_TIME
from hazecast.schemas import STORE_KEY
from hazecast.settings import HORIZONS
from hazecast.sources.tables import Tables

FIRST_ISSUE_TIME = datetime(2024, 2, 1, 20, tzinfo=UTC)

_HOURLY_DETAIL_COLUMNS = (
    "temperature_max",
    "humidity",
    "wind_speed",
    "local_date",
    "local_time",
    "day_name",
)


def _build_three_day_forecast(tables: Tables) -> DataFrame:
    models, score_fn = load_production(tables.model_registry)
    return forecast.three_day_forecast(
        tables.feature_store, models, tables.locations, score_fn
    )


def _build_hourly_forecast(tables: Tables, as_of: datetime) -> DataFrame:
    models, score_fn = load_production(tables.model_registry)
    return forecast.hourly_forecast(
        tables.feature_store, models, tables.locations, as_of, score_fn
    )


def calibrate_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply square-root and damped calibration to each stored AQI, using its city's calibration level."""
    tables = Tables(spark, data_dir)
    histories = history.city_histories(tables.feature_store, ["us_aqi"])
    us_aqi = col("us_aqi")
    calibration_level = col("calibration_level")
    return histories.apply(
        history_with_settings, tables.locations, "calibration_level"
    ).select(
        *STORE_KEY,
        us_aqi,
        calibration.sqrt_calibrated(us_aqi, calibration_level).alias("sqrt_aqi"),
        calibration.damped_calibrated(us_aqi, calibration_level).alias("damped_aqi"),
    )


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health category, color and advice level for each stored reading."""
    tables = Tables(spark, data_dir)
    histories = history.city_histories(tables.feature_store, ["us_aqi", "aqi"])
    readings_df = histories.apply(history_with_settings, tables.locations, "scale_1_5")
    labels = aqi.health_labels(col("aqi_value"), col("scale_1_5"))
    return (
        readings_df.withColumn("aqi_value", aqi.current_aqi())
        .withColumns(labels)
        .select(*STORE_KEY, "aqi_value", *labels)
    )


def forecast_three_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured city's three-day AQI forecast, calibrated and blended with its current AQI."""
    forecast_df = _build_three_day_forecast(Tables(spark, data_dir))
    return forecast_df.select(
        "city", "horizon", "ts", "current_aqi", "model_id", "raw_aqi", "forecast_aqi"
    )


def forecast_replay(
    spark: SparkSession,
    data_dir: str,
    start_time: datetime = FIRST_ISSUE_TIME,
    end_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Replay each past day's three-day forecast from point-in-time data and return it with the actual AQI."""
    tables = Tables(spark, data_dir)
    return publishing.replay(
        tables.feature_store,
        tables.model_registry,
        tables.locations,
        start_time,
        end_time,
    )


def forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unhealthy or hazardous alert for each forecast day that reaches its city's threshold."""
    return forecast.alerts(_build_three_day_forecast(Tables(spark, data_dir))).select(
        "city", "horizon", "aqi", "alert_level"
    )


def alert_log_append(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Append this run's hazardous alerts, skipping any already logged, and return the updated alert log."""
    tables = Tables(spark, data_dir)
    alert_log = Service.temporary(spark).adopt(alert_log=tables.alert_log).alert_log
    publishing.log_hazardous_alerts(
        forecast.alerts(_build_three_day_forecast(tables)), alert_log, as_of
    )
    return alert_log.read()


def forecast_document(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish a nested JSON forecast per city, log its hazardous alerts and return the flattened documents."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark)
    documents_df = publishing.publish_documents(
        _build_three_day_forecast(tables),
        tables.locations,
        service.path("forecasts"),
        service.alert_log,
        as_of,
    )
    return documents_df.selectExpr(
        "city",
        "error IS NULL AS has_data",
        "forecast.*",
        "concat_ws(',', transform(alerts, alert -> concat(alert.day, ':', alert.level))) AS alerts",
        *(
            f"model_metrics.day_{horizon}.rmse AS rmse_{horizon}"
            for horizon in HORIZONS
        ),
    )


def forecast_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the hourly forecast's input rows with their horizon and local date and time columns."""
    tables = Tables(spark, data_dir)
    inputs_df = forecast.hourly_inputs(tables.feature_store, tables.locations, as_of)
    return inputs_df.select(
        *STORE_KEY, "days_ahead", "horizon", *_HOURLY_DETAIL_COLUMNS
    )


def forecast_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the calibrated, smoothed hourly AQI forecast up to three local days ahead."""
    hourly_df = _build_hourly_forecast(Tables(spark, data_dir), as_of)
    return hourly_df.select(
        *STORE_KEY,
        "horizon",
        "model_id",
        "raw_aqi",
        "aqi_predicted",
        *_HOURLY_DETAIL_COLUMNS,
    )


def forecast_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the hourly forecast as a CSV report with categories and health advice, then read it back."""
    return publishing.publish_report(
        _build_hourly_forecast(Tables(spark, data_dir), as_of),
        Service.temporary(spark).path("report"),
    )


def daily_peak_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each city's maximum predicted AQI for each of the next three local days."""
    return dashboard.daily_peaks(_build_hourly_forecast(Tables(spark, data_dir), as_of))


def current_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each city's current observed AQI, falling back to the predicted value."""
    tables = Tables(spark, data_dir)
    latest_df = history.latest_rows(tables.feature_store)
    return dashboard.current_conditions(
        latest_df, _build_hourly_forecast(tables, as_of), tables.locations
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's recent pollutants, weather and AQI, including a worsening or improving trend."""
    recent_df = dashboard.recent_rows(Tables(spark, data_dir).feature_store)
    return dashboard.summarize_history(recent_df).drop("observed_ts", "observed_aqi")


def observed_forecast_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each city's recent AQI and hourly forecast as two connected time series."""
    tables = Tables(spark, data_dir)
    return dashboard.timeline(
        dashboard.recent_rows(tables.feature_store),
        _build_hourly_forecast(tables, as_of),
        tables.locations,
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build a dashboard row per configured city: current AQI, daily peaks, trend, outlook and day-1 model."""
    tables = Tables(spark, data_dir)
    recent_df = dashboard.recent_rows(tables.feature_store)
    return dashboard.build_snapshot(
        recent_df,
        _build_hourly_forecast(tables, as_of),
        tables.model_registry,
        tables.locations,
    )
