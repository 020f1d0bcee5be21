"""Streaming daily and rolling AQI means over hourly readings that are revised many times.

A revision can lower a peak or remove a value, which a running aggregate cannot undo. The readings are
therefore stored in a narrow table, and each micro-batch recomputes the aggregates it affects. Both tables are
partitioned by day and a batch accesses only the relevant days, so its cost does not grow with the stream's history.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from hazecast.functions.clock import SECONDS_PER_HOUR, epoch_hour, utc_date
from hazecast.operators.labels import HOURS_PER_DAY
from hazecast.operators.versions import (
    MAX_BROADCAST_KEYS,
    prefilter_by_keys,
    latest_per_key,
)
from hazecast.schemas import PARTITION_COLUMN, STORE_KEY, STORE_VERSION
from hazecast.sources.versioned_table import VersionedTable
from hazecast.streaming.landing import for_each_batch, with_batch_id

_READINGS_SCHEMA = f"city STRING, ts TIMESTAMP, written_at TIMESTAMP, row_id BIGINT, us_aqi DOUBLE, {PARTITION_COLUMN} DATE"


class _LiveAggregates(ABC):
    """Base class for aggregates over the latest version of each reading. Later batches supersede earlier results."""

    # Number of days to read before and after a revised day to recompute the affected aggregates.
    reach = 0

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: list[str]):
        self.readings = VersionedTable(
            spark,
            f"{folder}/readings",
            _READINGS_SCHEMA,
            STORE_KEY,
            STORE_VERSION,
            by_day=True,
        )
        schema = f"batch_id BIGINT, {schema}, {PARTITION_COLUMN} DATE"
        self.figures = VersionedTable(
            spark, f"{folder}/figures", schema, key, ["batch_id"], by_day=True
        )
        self._checkpoint = f"{folder}/checkpoint"

    def follow(self, features: DataFrame) -> DataStreamWriter:
        readings = features.select(
            *STORE_KEY,
            *STORE_VERSION,
            "us_aqi",
            utc_date(col("ts")).alias(PARTITION_COLUMN),
        )
        return for_each_batch(readings, self._absorb, self._checkpoint)

    def compact(self) -> None:
        """Drop superseded readings and aggregates. The stream must not be running."""
        for table in (self.readings, self.figures):
            if table.exists():
                table.compact()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = self.readings.append(
            batch_df, collect_set(PARTITION_COLUMN).alias("days")
        )
        days = {
            day + timedelta(offset)
            for day in metrics["days"]
            for offset in range(-self.reach, self.reach + 1)
        }
        updated_keys = batch_df.select("city", PARTITION_COLUMN).distinct()
        max_key_count = (
            updated_keys.count()
            if metrics["n_rows"] > MAX_BROADCAST_KEYS
            else metrics["n_rows"]
        )
        versions = prefilter_by_keys(
            self.readings.versions(days), updated_keys.select("city"), max_key_count
        )
        # Repartition once so that deduplication and any hourly aggregation share a single shuffle.
        by_hour = versions.withColumn("hour", epoch_hour(col("ts"))).repartitionByRange(
            "city", "hour"
        )
        aggregates = self._recompute(
            latest_per_key(by_hour, ["city", "hour", "ts"], STORE_VERSION), updated_keys
        )
        self.figures.append(with_batch_id(aggregates, batch_id))

    @abstractmethod
    def _recompute(self, readings: DataFrame, updated_keys: DataFrame) -> DataFrame:
        """Recompute all aggregates affected by the (city, day) pairs in `updated_keys`. `readings` has an `hour` column."""


class DailyMeans(_LiveAggregates):
    """Mean and peak AQI per city and UTC day."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "city STRING, n_rows BIGINT, n_values BIGINT, mean_aqi DOUBLE, peak_aqi DOUBLE"
        super().__init__(spark, folder, schema, ["city", PARTITION_COLUMN])

    def read(self) -> DataFrame:
        return self.figures.current().select(
            "city", PARTITION_COLUMN, "n_rows", "n_values", "mean_aqi", "peak_aqi"
        )

    def _recompute(self, readings: DataFrame, updated_keys: DataFrame) -> DataFrame:
        daily_stats = readings.groupBy("city", PARTITION_COLUMN).agg(
            count("*").alias("n_rows"),
            count("us_aqi").alias("n_values"),
            avg("us_aqi").alias("mean_aqi"),
            F.max("us_aqi").alias("peak_aqi"),
        )
        return daily_stats.join(updated_keys, ["city", PARTITION_COLUMN], "left_semi")


class RollingMeans(_LiveAggregates):
    """Trailing 24-hour mean AQI per city, evaluated at every full hour."""

    reach = 1

    def __init__(self, spark: SparkSession, folder: str):
        schema = "city STRING, period_end TIMESTAMP, n_values BIGINT, mean_aqi DOUBLE"
        super().__init__(spark, folder, schema, ["city", "period_end"])

    def read(self) -> DataFrame:
        """Return periods with at least 24 values. Those with fewer are still stored because they retract earlier means."""
        return (
            self.figures.current()
            .where(col("n_values") >= HOURS_PER_DAY)
            .drop("batch_id", PARTITION_COLUMN)
        )

    def _recompute(self, readings: DataFrame, updated_keys: DataFrame) -> DataFrame:
        """Aggregate readings by hour, then apply a sliding window over the hours (at most 48) in each day's periods.

        Each period is represented by a null placeholder row at its last hour, where the rolling sums are read. A day's
        placeholders are shuffled as a single row and exploded afterwards.
        """
        this_day_and_next = expr(
            f"explode(array({PARTITION_COLUMN}, {PARTITION_COLUMN} + 1)) AS period_day"
        )
        hourly = readings.groupBy("city", PARTITION_COLUMN, "hour").agg(
            count("us_aqi").alias("n"), F.sum("us_aqi").alias("total")
        )
        affected_days = updated_keys.select("city", this_day_and_next).distinct()
        first_hour = f"bigint(unix_date(period_day)) * {HOURS_PER_DAY}"
        hours_of_day = expr(
            f"sequence({first_hour}, {first_hour} + {HOURS_PER_DAY - 1})"
        )

        rolling_window = (
            Window.partitionBy("city", "period_day")
            .orderBy("hour")
            .rangeBetween(1 - HOURS_PER_DAY, 0)
        )
        rolling_sums = (
            hourly.select("city", this_day_and_next, "hour", "n", "total")
            .unionByName(affected_days, allowMissingColumns=True)
            .repartition("city", "period_day")
            .withColumn(
                "hour",
                explode(when(isnull("n"), hours_of_day).otherwise(array("hour"))),
            )
            .withColumns(
                {
                    "n_values": F.sum("n").over(rolling_window),
                    "sum": F.sum("total").over(rolling_window),
                }
            )
        )
        return rolling_sums.where("n IS NULL").select(
            "city",
            timestamp_seconds((col("hour") + 1) * SECONDS_PER_HOUR).alias("period_end"),
            zeroifnull("n_values").alias("n_values"),
            try_divide("sum", "n_values").alias("mean_aqi"),
            col("period_day").alias(PARTITION_COLUMN),
        )
