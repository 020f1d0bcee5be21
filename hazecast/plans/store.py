"""Loading, merging, compacting and reading the feature store.

Each load writes to a temporary copy of the snapshot's feature store and returns the full updated table.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from hazecast.jobs.service import Service
from hazecast.operators import deliveries, history, merging
from hazecast.plans import BACKFILL_START, SNAPSHOT_DAY
from hazecast.schemas import STORE_KEY, VALUE_COLUMNS
from hazecast.sources.archive import FileArchive
from hazecast.sources.tables import Tables

SCAN_START = datetime(2024, 3, 10, tzinfo=UTC)
SCAN_END = datetime(2024, 3, 25, tzinfo=UTC)


def _current_with_loaded_flag(service: Service, load_name: str) -> DataFrame:
    is_loaded = col("load_name").eqNullSafe(load_name)
    return service.store.current().select(
        *STORE_KEY, *VALUE_COLUMNS, is_loaded.alias("loaded")
    )


def _current_with_payload_id(service: Service) -> DataFrame:
    return service.store.current().selectExpr(
        *STORE_KEY, *VALUE_COLUMNS, "update_id AS payload_id"
    )


def daily_feature_load(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Load each city's archived payload for one day and return the updated store."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    load = service.loader(tables.locations).load_day(tables.raw_payloads, day)
    return _current_with_loaded_flag(service, load.name)


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping refresh payloads and return the store with the id of each row's latest payload."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    service.loader(tables.locations).refresh(tables.raw_payloads)
    return _current_with_payload_id(service)


def incremental_refresh(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Load the refresh payloads in id order over several incremental runs and return merge statistics per payload."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    ids = (
        deliveries.named(tables.raw_payloads, "range_").select("payload_id").distinct()
    )
    # Use percentiles just below each boundary, so each run gets a payload even with only `num_runs` payloads.
    cutoffs = ids.agg(
        percentile_approx(
            "payload_id", [i / num_runs - 1e-6 for i in range(1, num_runs)]
        )
    ).first()[0]
    for has_landed in [
        *(col("payload_id") <= cutoff for cutoff in cutoffs or []),
        lit(True),
    ]:
        service.loader(tables.locations).refresh(tables.raw_payloads.where(has_landed))

    aggregates = (count("*").alias("n_standing"), avg("us_aqi").alias("mean_aqi"))
    payload_stats = (
        _current_with_payload_id(service).groupBy("payload_id").agg(*aggregates)
    )
    return (
        service.refreshed.read()
        .join(payload_stats, "payload_id", "left")
        .fillna({"n_standing": 0})
    )


def backfill_features(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKFILL_START,
    last_day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Backfill a date range, including its one- to three-day labels, and return the updated store."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    load = service.loader(tables.locations).backfill(
        tables.raw_payloads, first_day, last_day
    )
    return _current_with_loaded_flag(service, load.name)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from JSON files alone. The snapshot stores them as rows, so they are exported first."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark)
    archive = FileArchive(spark, service.path("files"))
    archive.add(deliveries.named(tables.raw_payloads, "raw_"))
    service.loader(tables.locations).replay(archive.folder)
    return _current_with_payload_id(service)


def repopulate_forecast_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each city's cached three-hourly weather forecast for scoring and return the updated store."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    load = service.loader(tables.locations).load_forecast_weather(tables.raw_payloads)
    return _current_with_loaded_flag(service, load.name)


def feature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending partial updates and return the updated store."""
    tables = Tables(spark, data_dir)
    service = Service.temporary(spark).adopt(tables.feature_store)
    service.store.upsert(merging.collapse_updates(tables.feature_updates), "updates")
    return _current_with_loaded_flag(service, "updates")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserted, changed and unchanged row counts and the date range for each load and city."""
    tables = Tables(spark, data_dir)
    return merging.summarize_loads(tables.feature_store, tables.feature_updates)


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into daily partitions, keeping only the latest version of each city and timestamp."""
    compacted = Service.temporary(spark).store.compact(
        Tables(spark, data_dir).feature_store
    )
    return compacted.select(
        *STORE_KEY, "row_id", "written_at", "utc_date", "n_versions", *VALUE_COLUMNS
    )


def feature_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = SCAN_START,
    end: datetime | None = SCAN_END,
    cities: Sequence[str] | None = None,
    limit: int = 0,
) -> DataFrame:
    """Return each city's rows between two timestamps, numbered in time order."""
    df = history.scan_range(
        Tables(spark, data_dir).feature_store, start, end, cities, limit
    )
    return df.withColumn("row_no", col("row_no").cast("int"))


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest 1,000 rows, as used by forecasts and dashboards."""
    return history.city_histories(Tables(spark, data_dir).feature_store).apply(
        history.recent_features
    )


def data_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each configured city has enough history to explore, train and label, or needs a backfill."""
    tables = Tables(spark, data_dir)
    return history.check_history_sufficiency(tables.feature_store, tables.locations)
