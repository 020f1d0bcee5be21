"""Per-city state built from feature rows and registry entries: the latest row and the production models.

Every state field is a maximum, so it can be maintained by a stream or accumulated over past days in any order.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    count,
    date_add,
    expr,
    greatest,
    inline,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from hazecast.functions.clock import MICROS_PER_HOUR, local_date, add_hours
from hazecast.operators.cities import history_with_settings, listed_cities
from hazecast.operators.forecast import blend_predictions
from hazecast.operators.history import (
    city_histories,
    prefilter_to_latest,
    filter_by_time_range,
)
from hazecast.operators.labels import HOURS_PER_DAY
from hazecast.operators.registry import is_usable
from hazecast.operators.scoring import MODEL_COLUMNS, Scorer
from hazecast.schemas import NUMERIC_COLUMNS, STORE_VERSION
from hazecast.settings import HORIZONS

# The latest promotion per horizon, plus the latest with a null horizon, which withdraws all earlier promotions.
_PROMOTIONS = {
    **{f"promotion_{horizon}": horizon for horizon in HORIZONS},
    "withdrawal": None,
}
_STATE_FIELDS = ("row", *_PROMOTIONS)


def arrivals(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Union feature rows and promoted entries into one event table or stream, with `known` as the arrival time."""
    row = struct("ts", *STORE_VERSION, *NUMERIC_COLUMNS)
    entry = struct(
        "model_id",
        *(name for name in registry.columns if name not in ("model_id", "city")),
    )
    feature_events = features.select(
        "city", col("written_at").alias("known"), row.alias("row")
    )
    promotion_events = registry.where("promoted").select(
        "city", col("created_at").alias("known"), entry.alias("entry")
    )
    return feature_events.unionByName(promotion_events, allowMissingColumns=True)


def aggregate_state(events: DataFrame, *keys: str) -> DataFrame:
    """Return one state row per city and `keys`. Structs compare field by field, so their ordering fields come first."""
    promotions = (
        F.max(when(col("entry.horizon").eqNullSafe(horizon), col("entry"))).alias(name)
        for name, horizon in _PROMOTIONS.items()
    )
    return events.groupBy("city", *keys).agg(F.max("row").alias("row"), *promotions)


def extract_registry_entries(states: DataFrame) -> DataFrame:
    """Return the registry entries contained in the output of `aggregate_state`."""
    return states.select("city", inline(array_compact(array(*_PROMOTIONS))))


def forecast_from_state(
    states: DataFrame,
    locations: DataFrame,
    scorer: Scorer,
    flag_missing: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the three-day forecast and `production_id` for each state row of a listed city that has features.

    `flag_missing` flags the missing models. Omit it if their entries were already flagged upstream.
    """
    keys = [name for name in states.columns if name not in _STATE_FIELDS]
    promotions = ", ".join(
        f"struct({horizon} AS horizon, promotion_{horizon} AS entry)"
        for horizon in HORIZONS
    )
    horizon_rows = states.where("row IS NOT NULL").selectExpr(
        *keys, "row", "withdrawal", f"inline(array({promotions}))"
    )
    active_entry = expr("if(entry.model_id < withdrawal.model_id, NULL, entry)")
    horizon_rows = horizon_rows.select(
        struct(*keys, "horizon", "row.*").alias("day"), active_entry.alias("entry")
    ).select("day", "entry.*")
    horizon_rows = flag_missing(horizon_rows) if flag_missing else horizon_rows

    model = when(is_usable(), struct(*map(expr, MODEL_COLUMNS)))
    scoring_input = horizon_rows.select(
        "day.*", col("model_id").alias("production_id"), model.alias("model")
    )
    scoring_input = scoring_input.join(
        listed_cities(locations, "zone", "calibration_level", "scale_1_5"), "city"
    )
    return blend_predictions(scorer(scoring_input.select("*", "model.*").drop("model")))


def _with_first_issue(
    df: DataFrame, arrival_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows visible to any daily forecast run from `start` to `end`, with the first such run's index as `issue`."""
    if start > end:
        raise ValueError(f"The replay starts at {start}, after its end at {end}.")
    elapsed_days = (unix_micros(arrival_column) - unix_micros(lit(start))) / (
        HOURS_PER_DAY * MICROS_PER_HOUR
    )
    visible_rows = df.where(
        col(arrival_column) <= start + timedelta(days=(end - start).days)
    )
    return visible_rows.withColumn("issue", greatest(ceil(elapsed_days), lit(0)))


def in_production_between(
    registry: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the entries in production at any daily forecast run from `start` to `end`. Only these affect a replay.

    Demotion is permanent, so it is enough to check each entry at the first run it was visible to.
    """
    promoted = _with_first_issue(registry.where("promoted"), "created_at", start, end)
    latest_promotion_id = F.max("model_id").over(
        Window.partitionBy("city", "horizon").orderBy("issue")
    )
    latest_withdrawal_id = F.max(expr("if(horizon IS NULL, model_id, NULL)")).over(
        Window.partitionBy("city").orderBy("issue")
    )
    with_latest_id = promoted.withColumn(
        "_last_id", greatest(latest_promotion_id, latest_withdrawal_id)
    )
    return with_latest_id.where("model_id = _last_id").select(*registry.columns)


def replay_forecasts(
    store: DataFrame,
    registry: DataFrame,
    locations: DataFrame,
    start: datetime,
    end: datetime,
    scorer: Scorer,
) -> DataFrame:
    """Backtest the daily forecasts from `start` to `end` against the actual mean AQI of each target date.

    Forecasts are point-in-time correct: each uses only the rows and models that existed at its issue time. History is
    reduced to one row per city and day before it is accumulated, so the cost does not multiply with the number of days.
    """
    n_days = (end - start).days + 1
    latest = prefilter_to_latest(
        _with_first_issue(store, "written_at", start, end), ["city", "issue"]
    )
    daily_updates = aggregate_state(
        _with_first_issue(arrivals(latest, registry), "known", start, end), "issue"
    )

    running_window = Window.partitionBy("city").orderBy("issue")
    states = daily_updates.withColumns(
        {name: F.max(name).over(running_window) for name in _STATE_FIELDS}
    )
    states = states.withColumn(
        "next_issue", lead("issue", 1, n_days).over(running_window)
    )
    daily_states = states.withColumn(
        "issue", expr("explode(sequence(issue, next_issue - 1))")
    )
    issued_at = add_hours(lit(start), col("issue") * HOURS_PER_DAY).alias("issued_at")
    forecasts = forecast_from_state(
        daily_states.select("city", issued_at, *_STATE_FIELDS), locations, scorer
    )

    target_date = date_add(local_date(col("issued_at"), col("zone")), col("horizon"))
    forecasts = forecasts.where("forecast_aqi IS NOT NULL").withColumn(
        "target_date", target_date
    )
    readings = city_histories(
        filter_by_time_range(store, start, end), ["us_aqi"]
    ).apply(history_with_settings, locations, "zone")
    actuals = readings.groupBy(
        "city", local_date(col("ts"), col("zone")).alias("target_date")
    ).agg(count("us_aqi").alias("n_actual"), avg("us_aqi").alias("actual_aqi"))
    forecast_columns = (
        "ts",
        "row_id",
        "current_aqi",
        "model_id",
        "raw_aqi",
        "forecast_aqi",
        "alert_level",
    )
    with_actuals = forecasts.join(actuals, ["city", "target_date"], "left").fillna(
        {"n_actual": 0}
    )
    return with_actuals.select(
        "city",
        "issued_at",
        "horizon",
        *forecast_columns,
        "target_date",
        "n_actual",
        "actual_aqi",
    )
