"""Metrics for the city dashboard.

Both input tables have a bounded number of rows per city: `recent` holds the latest stored rows with
their `recency`, and `hourly` holds the hourly forecast. Windows partitioned by city are therefore safe from skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    inline,
    isnotnull,
    lead,
    min_by,
    row_number,
    when,
)

from hazecast.functions.aqi import current_aqi, health_advice, health_labels
from hazecast.functions.calibration import damped_calibrated
from hazecast.operators import history
from hazecast.operators.cities import listed_cities
from hazecast.operators.registry import production_entries
from hazecast.settings import HORIZONS


def recent_rows(store: DataFrame) -> DataFrame:
    columns = ("pm2_5", "pm10", "temperature_max", "humidity", "us_aqi", "aqi")
    return history.city_histories(store, columns).map(history.recent).rows


def summarize_history(recent: DataFrame) -> DataFrame:
    """Compute each city's recent means, peak AQI, latest reading and trend relative to the mean."""
    is_latest = col("recency") == 1
    summary = recent.groupBy("city").agg(
        count("*").alias("n_rows"),
        avg("pm2_5").alias("mean_pm2_5"),
        avg("pm10").alias("mean_pm10"),
        avg("temperature_max").alias("mean_temperature"),
        avg("humidity").alias("mean_humidity"),
        avg("us_aqi").alias("mean_aqi"),
        F.max("us_aqi").alias("peak_aqi"),
        F.max(when(is_latest, col("us_aqi"))).alias("last_aqi"),
        F.max("ts").alias("observed_ts"),
        F.max(when(is_latest, current_aqi())).alias("observed_aqi"),
    )
    return summary.withColumn(
        "trend", expr("if(last_aqi - mean_aqi > 1e-9, 'Worsening', 'Improving')")
    )


def latest_observations(latest: DataFrame) -> DataFrame:
    """Return the observation columns of `summarize_history`, using only each city's latest row."""
    return latest.select(
        "city", col("ts").alias("observed_ts"), current_aqi().alias("observed_aqi")
    )


def summarize_forecast(hourly: DataFrame) -> DataFrame:
    """Compute each city's first forecast hour, overall mean and peak AQI, and hour count and peak per forecast day."""
    daily_stats = (
        expr(f"""struct({day} AS days_ahead, count_if(days_ahead = {day}) AS n_hours,
                       max(if(days_ahead = {day}, aqi_predicted, NULL)) AS peak_aqi)""")
        for day in HORIZONS
    )
    return hourly.groupBy("city", "today", "scale_1_5").agg(
        F.min("ts").alias("predicted_ts"),
        min_by("aqi_predicted", "ts").alias("predicted_aqi"),
        avg("aqi_predicted").alias("outlook_mean"),
        F.max("aqi_predicted").alias("outlook_peak"),
        array(*daily_stats).alias("days"),
    )


def daily_peaks(hourly: DataFrame) -> DataFrame:
    """Return the peak predicted AQI and its category for each of the next three local days."""
    daily_stats = summarize_forecast(hourly).select(
        "city", "today", "scale_1_5", inline("days")
    )
    labelled = daily_stats.withColumns(health_labels(col("peak_aqi"), col("scale_1_5")))
    local_date = date_add("today", "days_ahead").alias("local_date")
    return labelled.select(
        "city", "days_ahead", local_date, "n_hours", "peak_aqi", "category", "color"
    )


def _with_current_aqi(
    observed: DataFrame, hourly: DataFrame, locations: DataFrame, how: str
) -> DataFrame:
    """Join configured cities to both summaries and add `current_aqi`: the observed value, else the first prediction."""
    cities = listed_cities(locations, "calibration_level", "scale_1_5").join(
        observed, "city", how
    )
    joined = cities.join(summarize_forecast(hourly).drop("scale_1_5"), "city", "left")
    is_observed = col("observed_aqi").isNotNull()
    calibrated = damped_calibrated(col("observed_aqi"), col("calibration_level"))
    return joined.withColumns(
        {
            "ts": when(is_observed, col("observed_ts")).otherwise(col("predicted_ts")),
            "current_aqi": coalesce(calibrated, "predicted_aqi"),
            "basis": when(is_observed, "Current Observed").when(
                isnotnull("predicted_ts"), "Current Predicted"
            ),
        }
    )


def current_conditions(
    latest: DataFrame, hourly: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the current AQI, category and advice level for each configured city with stored rows."""
    current = _with_current_aqi(latest_observations(latest), hourly, locations, "inner")
    labels = health_labels(col("current_aqi"), col("scale_1_5"))
    return current.withColumns(labels).select(
        "city", "ts", "current_aqi", "basis", *labels
    )


def build_snapshot(
    recent: DataFrame, hourly: DataFrame, registry: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one row of dashboard summary metrics per configured city."""
    day1_models = (
        production_entries(registry).where("horizon = 1").select("city", "metrics")
    )
    cities = _with_current_aqi(
        summarize_history(recent), hourly, locations, "left"
    ).join(day1_models, "city", "left")
    return cities.select(
        "city",
        "current_aqi",
        "basis",
        *(
            col("days")[index]["peak_aqi"].alias(f"peak_day_{day}")
            for index, day in enumerate(HORIZONS)
        ),
        col("mean_aqi").alias("history_mean"),
        col("peak_aqi").alias("history_peak"),
        "trend",
        "outlook_mean",
        "outlook_peak",
        health_labels(col("outlook_mean"), col("scale_1_5"))["category"].alias(
            "outlook_category"
        ),
        col("metrics.model").alias("lead_model"),
        col("metrics.rmse").alias("lead_rmse"),
    )


def timeline(recent: DataFrame, hourly: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the `Observed` and `Predicted` chart series. Predicted point 0 repeats the last observed point."""
    observed = recent.join(locations, "city", "left_semi").selectExpr(
        "city", "'Observed' AS series", "ts", "us_aqi AS aqi"
    )
    predicted = hourly.selectExpr(
        "city", "'Predicted' AS series", "ts", "aqi_predicted AS aqi"
    )
    window = Window.partitionBy("city").orderBy("series", "ts")
    # Flag the last observed point, which is the one followed by a predicted point.
    flagged = observed.unionByName(predicted).withColumn(
        "is_link", lead("series").over(window) != col("series")
    )
    numbered = flagged.withColumn(
        "point_no",
        row_number().over(Window.partitionBy("city", "series").orderBy("ts")),
    )
    point = "struct(series, point_no)"
    connector = "struct('Predicted' AS series, 0 AS point_no)"
    return numbered.selectExpr(
        "city",
        f"inline(if(is_link, array({point}, {connector}), array({point})))",
        "ts",
        "aqi",
    )


def report_lines(hourly: DataFrame) -> DataFrame:
    """Format the hourly forecast as report rows numbered in local time order, with AQI category and health advice."""
    aqi = col("aqi_predicted")
    columns = {
        "line_no": row_number().over(
            Window.partitionBy("city").orderBy("local_date", "local_time", "ts")
        ),
        "aqi": aqi,
        **health_labels(aqi, col("scale_1_5")),
        "advice": health_advice(aqi),
    }
    return hourly.withColumns(columns).select(
        "city",
        "line_no",
        "local_date",
        "day_name",
        "local_time",
        "aqi",
        "category",
        "advice_level",
        "advice",
    )
