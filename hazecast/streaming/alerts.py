"""Streaming jobs that refresh three-day forecasts and alerts as feature rows and models arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from hazecast.functions.clock import utc_date
from hazecast.models.serving import SavedModels, load_production
from hazecast.operators import forecast, standing
from hazecast.schemas import PARTITION_COLUMN, NUMERIC_COLUMNS, STORE_VERSION
from hazecast.sources.versioned_table import VersionedTable
from hazecast.sources.workspace import intermediate_tables
from hazecast.streaming.landing import for_each_batch, with_batch_id
from hazecast.streaming.thinning import prefilter_latest

_ROW_ORDER = ("ts", *STORE_VERSION)
_FORECAST_KEY_DDL = (
    "city STRING, horizon INT, ts TIMESTAMP, row_id BIGINT, production_id BIGINT"
)
_FORECASTS_SCHEMA = f"{_FORECAST_KEY_DDL}, raw_aqi DOUBLE, forecast_aqi DOUBLE, alert_level STRING, batch_id BIGINT"
_ALERTS_SCHEMA = f"{_FORECAST_KEY_DDL}, aqi DOUBLE, forecast_date STRING, message STRING, created_at TIMESTAMP, {PARTITION_COLUMN} DATE"
_ALERT_KEY = ["city", "horizon", "ts", "row_id", "production_id"]
_SCORED_COLUMNS = [*_ALERT_KEY, "written_at", "raw_aqi", "forecast_aqi", "alert_level"]

_BATCHES_PER_COMPACTION = 24


def _select_latest_candidates(features: DataFrame) -> DataFrame:
    return prefilter_latest(features.select("city", *_ROW_ORDER, *NUMERIC_COLUMNS))


class LiveForecasts:
    """Maintains each city's current forecasts and a hazardous alert log, deduplicated by feature row and model.

    The streaming state is one row per city, and a micro-batch reads only the log partitions that it appends to.
    Alerts are timestamped with their feature row's `written_at`, so replaying a micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.forecasts = VersionedTable(
            spark,
            f"{folder}/forecasts",
            _FORECASTS_SCHEMA,
            ["city", "horizon"],
            ["batch_id"],
        )
        self.alert_log = VersionedTable(
            spark,
            f"{folder}/alerts",
            _ALERTS_SCHEMA,
            _ALERT_KEY,
            ["created_at"],
            by_day=True,
        )
        self._checkpoint = f"{folder}/checkpoint"

    def follow(
        self,
        features: DataFrame,
        load_registry: Callable[[], DataFrame],
        locations: DataFrame,
    ) -> DataStreamWriter:
        """Rescore the cities in each micro-batch, using the models that `load_registry` returns at that time."""
        latest_row = max_by(struct(*_ROW_ORDER, *NUMERIC_COLUMNS), struct(*_ROW_ORDER))

        def rescore(latest_features: DataFrame) -> DataFrame:
            models, score_fn = load_production(load_registry())
            forecasts = forecast.three_day_forecast(
                latest_features, models, locations, score_fn
            )
            return forecasts.withColumn("production_id", col("model_id"))

        states = (
            _select_latest_candidates(features)
            .groupBy("city")
            .agg(latest_row.alias("row"))
        )
        return self._maintain(states.select("city", "row.*"), rescore)

    def follow_with_promotions(
        self, features: DataFrame, registry_entries: DataFrame, locations: DataFrame
    ) -> DataStreamWriter:
        """Consume the registry as a second stream, so that a model promotion alone refreshes its city's forecasts."""

        def rescore(states: DataFrame) -> DataFrame:
            models = SavedModels(standing.extract_registry_entries(states))
            return standing.forecast_from_state(
                states, locations, models.score, models.marked
            )

        return self._maintain(
            standing.aggregate_state(
                standing.arrivals(_select_latest_candidates(features), registry_entries)
            ),
            rescore,
        )

    def _maintain(
        self, states: DataFrame, rescore: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is committed when the micro-batch is fully consumed, so it should be evaluated exactly once.
            with intermediate_tables("live-forecasts") as materialize:
                forecasts = materialize(
                    rescore(materialize(batch_df)).select(*_SCORED_COLUMNS)
                ).withColumn(PARTITION_COLUMN, utc_date(col("ts")))
                alert_dates_agg = collect_set(
                    when(col("alert_level") == "hazardous", col(PARTITION_COLUMN))
                ).alias("days")
                if alert_dates := self.forecasts.append(
                    with_batch_id(forecasts, batch_id), alert_dates_agg
                )["days"]:
                    alert_candidates = forecasts.withColumn("aqi", col("forecast_aqi"))
                    self.alert_log.append_missing(
                        forecast.to_alert_log_entries(
                            alert_candidates, col("written_at")
                        ),
                        alert_dates,
                    )
            if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
                self.forecasts.compact()

        return for_each_batch(states, process_batch, self._checkpoint)
