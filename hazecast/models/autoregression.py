"""Hourly autoregressive forecast based on the previous hour's AQI and the time of day. Requires no weather data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    cos,
    element_at,
    expr,
    lag,
    lit,
    max_by,
    pi,
    pmod,
    posexplode,
    sequence,
    sin,
)

from hazecast.functions.aqi import clip_aqi
from hazecast.functions.clock import epoch_hour, add_hours
from hazecast.models.ridge import fit_ridge
from hazecast.operators.history import city_histories
from hazecast.operators.series import Series

MIN_PAIRS = 20


def _time_of_day_features(timestamp: Column) -> dict[str, Column]:
    angle = 2 * pi() * pmod(epoch_hour(timestamp), lit(24)) / 24
    return {"sine": sin(angle), "cosine": cos(angle)}


def _hourly_pairs(history: Series) -> DataFrame:
    """Pair each reading with the reading exactly one hour earlier, dropping those without one.

    Sorting by the offset within the hour first makes the two adjacent, even if other readings fall between them.
    """

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous": lag("us_aqi").over(window),
                "previous_ts": lag("ts").over(window),
            }
        )

    df = history.rows.withColumn("offset", expr("pmod(unix_micros(ts), 3600000000)"))
    paired = (
        history.regrouped(df, order=["offset", "ts"])
        .with_neighbours(add_lag_columns, before=1)
        .rows
    )
    return paired.where(add_hours(col("previous_ts"), 1) == col("ts"))


def forecast_recursively(
    store: DataFrame, as_of: datetime, hours: int = 72
) -> DataFrame:
    """Fit a model per city on readings up to `as_of`, then use each hour's prediction as input for the next."""
    observed = city_histories(store.where(col("ts") <= as_of), ["us_aqi"]).map(
        Series.where, "us_aqi IS NOT NULL"
    )
    pairs = observed.apply(_hourly_pairs).withColumns(
        {"label": col("us_aqi"), **_time_of_day_features(col("ts"))}
    )
    models = fit_ridge(pairs, ["city"], ["previous", "sine", "cosine"]).where(
        col("n_train") >= MIN_PAIRS
    )
    latest = observed.rows.groupBy("city").agg(
        F.max("ts").alias("start"), max_by("us_aqi", "ts").alias("start_aqi")
    )

    def append_prediction(acc: Column, step: Column) -> Column:
        features = [
            element_at(acc, -1),
            *_time_of_day_features(add_hours(col("start"), step)).values(),
        ]
        prediction = sum(
            (col("weights")[i] * feature for i, feature in enumerate(features)),
            col("intercept"),
        )
        return array_append(acc, clip_aqi(prediction))

    forecast = aggregate(
        sequence(lit(1), lit(hours)), array("start_aqi"), append_prediction
    )
    steps = models.join(latest, "city").select(
        "city", "start", posexplode(forecast).alias("step", "aqi_predicted")
    )
    ts = add_hours(col("start"), col("step"))
    return steps.where("step > 0").select(
        "city", "step", ts.alias("ts"), "aqi_predicted"
    )
