"""Per-city time series from the feature store, where each row is a full version of a (city, timestamp) record."""

import operator
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, lit, zeroifnull

from hazecast import settings
from hazecast.functions.aqi import current_aqi
from hazecast.functions.clock import utc_date
from hazecast.functions.numbers import median_of_three
from hazecast.operators.crowding import HotKeys, max_group_rows
from hazecast.operators.series import Series, SeriesSet
from hazecast.operators.versions import (
    broadcast_if_small,
    prefilter_by_keys,
    latest_per_key,
)
from hazecast.schemas import PARTITION_COLUMN, STORE_KEY, STORE_VERSION, VALUE_COLUMNS


def current_rows(store: DataFrame) -> DataFrame:
    """Return the latest version for each city and timestamp."""
    return latest_per_key(store, STORE_KEY, STORE_VERSION)


def prefilter_to_latest(store: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter to the versions at each key's latest timestamp. The result may also include other rows.

    Finding the maximum timestamp needs one value per key, whereas selecting whole rows makes each task sort its input.
    """
    max_timestamps = store.groupBy(*keys).agg(F.max("ts").alias("ts"))
    return prefilter_by_keys(store, max_timestamps, max_timestamps.count())


def latest_rows(store: DataFrame) -> DataFrame:
    """Return each city's row with the latest timestamp, which is usually a provider's forecast for a future hour."""
    return latest_per_key(
        prefilter_to_latest(store, ["city"]), ["city"], ["ts", *STORE_VERSION]
    )


def city_histories(
    store: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, tasks: int | None = None
) -> SeriesSet:
    """Return each city's current rows as a time series. This takes a single shuffle, except for hot keys."""
    versions = SeriesSet.of(
        store.select(*STORE_KEY, *STORE_VERSION, *columns),
        ["city"],
        ["ts"],
        tasks=tasks,
    )
    return versions.map(
        lambda series: series.holding(current_rows(series.rows).drop(*STORE_VERSION))
    )


def pooled_rows(store: DataFrame) -> DataFrame:
    """Return all cities' current rows. A large store is repartitioned first so that no task sorts whole files."""
    fits_single_task = store.count() <= max_group_rows(store.sparkSession)
    return current_rows(store if fits_single_task else store.repartition(*STORE_KEY))


def filter_by_cities(store: DataFrame, cities: DataFrame) -> DataFrame:
    """Return all versions for `cities`, which may contain duplicates. The join shuffles only for very many cities."""
    city_keys = broadcast_if_small(cities.select("city").distinct())
    return HotKeys.of(store, ["city"]).join(
        store, city_keys, ["city"], ["ts", "row_id"], "inner"
    )


def filter_by_time_range(
    store: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter versions to an inclusive time range, with partition pruning if the store is partitioned by date."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            store = store.where(compare(col("ts"), bound))
            if PARTITION_COLUMN in store.columns:
                store = store.where(
                    compare(col(PARTITION_COLUMN), utc_date(lit(bound)))
                )
    return store


def scan_range(
    store: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    cities: Sequence[str] | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return current rows in an inclusive range, numbered per city. A positive `limit` keeps each city's oldest."""
    store = filter_by_time_range(store, start, end)
    if cities is not None:
        store = store.where(col("city").isin(list(cities)))
    rows = city_histories(store).map(lambda series: series.numbered("row_no")).rows
    return (rows.where(col("row_no") <= limit) if limit else rows).select(
        *STORE_KEY, "row_no", *VALUE_COLUMNS
    )


def recent(history: Series, rows: int = settings.SERVING_ROWS) -> Series:
    """Return each city's most recent rows, with `recency` 1 for the latest. A city's result always fits in one task."""
    return history.last(rows, "recency")


def recent_versions(store: DataFrame) -> DataFrame:
    """Reduce the store to the current versions of each city's most recent rows."""
    versions = SeriesSet.of(
        store.select(*STORE_KEY, *STORE_VERSION, *VALUE_COLUMNS), ["city"], ["ts"]
    )
    return versions.map(
        lambda series: recent(series.holding(current_rows(series.rows)))
    ).rows.drop("recency")


def recent_features(history: Series, rows: int = settings.SERVING_ROWS) -> DataFrame:
    """Return each city's most recent rows in the serving schema, with the AQI to display for each."""
    return recent(history, rows).rows.select(
        *STORE_KEY, "recency", current_aqi().alias("current_aqi"), *VALUE_COLUMNS
    )


def with_smoothed(series: Series, source: str, name: str) -> Series:
    """Add a centred three-row rolling median of a column, which removes isolated spikes and fills isolated nulls."""

    def smooth(rows: DataFrame, window: WindowSpec) -> DataFrame:
        with_lag_lead = rows.withColumns(
            {"_before": lag(source).over(window), "_after": lead(source).over(window)}
        )
        median = median_of_three(col("_before"), col(source), col("_after"))
        return with_lag_lead.withColumn(name, median).drop("_before", "_after")

    return series.with_neighbours(smooth, before=1, after=1)


def check_history_sufficiency(store: DataFrame, locations: DataFrame) -> DataFrame:
    """Report each configured city's row count and time range, and which minimum row thresholds it meets."""
    coverage = store.groupBy("city").agg(
        count_distinct("ts").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    n_rows = zeroifnull("n_rows")
    return (
        locations.select("city")
        .join(coverage, "city", "left")
        .withColumns(
            {
                "n_rows": n_rows,
                "backfill_due": n_rows < settings.MIN_ROWS_WITHOUT_BACKFILL,
                "can_shift_targets": n_rows >= settings.MIN_ROWS_TO_SHIFT_TARGETS,
                "can_train": n_rows >= settings.MIN_ROWS_TO_TRAIN,
                "can_explore": n_rows >= settings.MIN_ROWS_TO_EXPLORE,
            }
        )
    )
