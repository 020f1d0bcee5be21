"""Three-day and hourly AQI forecasts, and forecast alerts.

Both forecasts use the same models but serve different purposes. The three-day forecast scores a city's latest row
once per horizon and blends the result with the current AQI. The hourly forecast scores each upcoming
row independently, then calibrates and smooths the predictions.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    lit,
    map_filter,
    rint,
    sort_array,
    when,
)

from hazecast.functions.aqi import alert_level, current_aqi
from hazecast.functions.calibration import blend_forecast, damped_calibrated
from hazecast.functions.clock import local_date, time_labels
from hazecast.operators.cities import listed_cities
from hazecast.operators.history import (
    city_histories,
    latest_rows,
    recent,
    with_smoothed,
    filter_by_time_range,
)
from hazecast.operators.scoring import Scorer, aligned_models, with_linear_prediction
from hazecast.operators.series import Series
from hazecast.operators.versions import latest_per_key
from hazecast.schemas import NUMERIC_COLUMNS
from hazecast.settings import HORIZONS

LOWEST_PLAUSIBLE_TEMPERATURE = -10
NO_DATA_MESSAGE = "There are no stored features for this city yet."


def three_day_forecast(
    store: DataFrame,
    registry: DataFrame,
    locations: DataFrame,
    scorer: Scorer = with_linear_prediction,
) -> DataFrame:
    """Return one row per horizon for each configured city with stored rows. Horizons with no model have no forecast."""
    latest = latest_rows(store).join(
        listed_cities(locations, "calibration_level", "scale_1_5"), "city"
    )
    inputs = latest.withColumn("horizon", explode(lit(list(HORIZONS))))
    return blend_predictions(
        scorer(inputs.join(aligned_models(registry), ["city", "horizon"], "left"))
    )


def blend_predictions(scored: DataFrame) -> DataFrame:
    """Derive `raw_aqi`, `forecast_aqi` and `alert_level` from the `prediction` for each city's latest row."""
    blended_aqi = blend_forecast(
        col("current_aqi"), col("raw_aqi"), col("calibration_level")
    )
    return (
        scored.withColumns({"current_aqi": current_aqi(), "raw_aqi": col("prediction")})
        .withColumn("forecast_aqi", blended_aqi)
        .withColumn("alert_level", alert_level(col("forecast_aqi"), col("scale_1_5")))
    )


def alerts(daily_forecast: DataFrame) -> DataFrame:
    """Return the forecast days that reach their city's unhealthy or hazardous threshold."""
    alert = expr(
        "if(alert_level IS NULL, NULL, array(struct(forecast_aqi AS aqi, alert_level)))"
    )
    return daily_forecast.select("city", "horizon", "ts", "row_id", inline(alert))


def to_alert_log_entries(raised_alerts: DataFrame, created_at: Column) -> DataFrame:
    """Convert hazardous alerts to alert log entries. Unhealthy alerts are displayed but not logged."""
    return raised_alerts.where("alert_level = 'hazardous'").withColumns(
        {
            "forecast_date": format_string("Day +%d", "horizon"),
            "message": format_string("Hazardous AQI %.0f", rint("aqi")),
            "created_at": created_at,
        }
    )


def documents(daily_forecast: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one nested forecast document per configured city, setting `error` for cities without stored rows."""

    def build_day_map(column: str) -> Column:
        pairs = (
            f"'day_{day}', max(if(horizon = {day}, {column}, NULL))" for day in HORIZONS
        )
        return expr(f"map({', '.join(pairs)})")

    alert = expr(
        "if(alert_level IS NULL, NULL, struct(horizon AS day, forecast_aqi AS aqi, alert_level AS level))"
    )
    nested = daily_forecast.groupBy("city").agg(
        build_day_map("forecast_aqi").alias("forecast"),
        sort_array(collect_list(alert)).alias("alerts"),
        map_filter(
            build_day_map("metrics"), lambda _, metrics: metrics.isNotNull()
        ).alias("model_metrics"),
    )
    all_cities = locations.select("city").join(nested, "city", "left")
    return all_cities.withColumn(
        "error", when(col("forecast").isNull(), NO_DATA_MESSAGE)
    )


def hourly_inputs(store: DataFrame, locations: DataFrame, as_of: datetime) -> DataFrame:
    """Select the configured cities' upcoming rows with plausible weather, up to three local days ahead.

    Only each city's most recent rows are used, so the row count per city is bounded. Older rows
    cannot affect that selection, so the scan skips them.
    """
    upcoming = filter_by_time_range(store, start=as_of - timedelta(hours=1))
    rows = city_histories(upcoming, NUMERIC_COLUMNS).map(recent).rows
    valid_rows = rows.where(
        (col("temperature_max") >= LOWEST_PLAUSIBLE_TEMPERATURE) & (col("humidity") > 0)
    )
    enriched = valid_rows.join(
        listed_cities(locations, "zone", "calibration_level", "scale_1_5"), "city"
    )
    zone = col("zone")
    return (
        enriched.withColumns(
            {"today": local_date(lit(as_of), zone), **time_labels(col("ts"), zone)}
        )
        .withColumn("days_ahead", datediff("local_date", "today"))
        .where(col("days_ahead").between(0, max(HORIZONS)))
        .withColumn("horizon", greatest("days_ahead", lit(1)))
    )


def route_models(registry: DataFrame) -> DataFrame:
    """Select the hourly forecast's model for each city and horizon, falling back to the one-day model."""
    served_horizons = when(col("model_horizon") == 1, lit(list(HORIZONS))).otherwise(
        array("model_horizon")
    )
    candidates = aligned_models(registry).withColumn(
        "horizon", explode(served_horizons)
    )
    return latest_per_key(candidates, ["city", "horizon"], ["model_horizon"])


def hourly_forecast(
    store: DataFrame,
    registry: DataFrame,
    locations: DataFrame,
    as_of: datetime,
    scorer: Scorer = with_linear_prediction,
) -> DataFrame:
    """Score the hourly inputs, adding `raw_aqi` and the calibrated, smoothed `aqi_predicted`."""
    inputs = hourly_inputs(store, locations, as_of).join(
        route_models(registry), ["city", "horizon"], "left"
    )
    scored = scorer(inputs).withColumnRenamed("prediction", "raw_aqi")
    calibrated = scored.withColumn(
        "calibrated_aqi", damped_calibrated(col("raw_aqi"), col("calibration_level"))
    )
    return with_smoothed(
        Series(calibrated, ("city",), ("ts",)), "calibrated_aqi", "aqi_predicted"
    ).rows
