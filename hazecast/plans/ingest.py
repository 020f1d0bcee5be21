"""Query plans for archiving, validating and decoding provider responses and raw payloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs import archiving
from hazecast.jobs.service import Service
from hazecast.operators import deliveries, fetches, payloads
from hazecast.plans import BACKFILL_START, SNAPSHOT_DAY
from hazecast.schemas import POLLUTANTS, VALUE_COLUMNS, WEATHER_COLUMNS
from hazecast.sources.tables import Tables

_ENTRY_COLUMNS = ("payload_id", "seq", "city", "ts")


def fetch_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one JSON payload per city and day, with provider failover, and return each payload's lineage."""
    tables = Tables(spark, data_dir)
    archive = Service.temporary(spark).archive
    return archiving.archive_fetches(
        tables.columnar_fetches, tables.record_fetches, tables.locations, archive
    )


def union_current_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the record provider's current and forecast air quality readings into one sequence per fetch."""
    tables = Tables(spark, data_dir)
    return fetches.air_readings(tables.record_fetches, tables.locations)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per record-provider fetch, filling missing values from its forecast."""
    return fetches.weather_records(Tables(spark, data_dir).record_fetches)


def harmonize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the record provider's weather to the columnar provider's daily schema."""
    return fetches.weather_days(Tables(spark, data_dir).record_fetches)


def missing_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = BACKFILL_START,
    end_date: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Return the dates in the backfill range that still need to be fetched for each city."""
    tables = Tables(spark, data_dir)
    return deliveries.missing_days(
        tables.raw_payloads, tables.locations, start_date, end_date
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw payload's shape and validation status, quarantining those with no valid rows."""
    return archiving.validate_payloads(
        Tables(spark, data_dir).raw_payloads, Service.temporary(spark).quarantine
    )


def _load_parsed_payloads(spark: SparkSession, data_dir: str, shape: str) -> DataFrame:
    parsed_df = payloads.parse_payloads(
        deliveries.distinct(Tables(spark, data_dir).raw_payloads)
    )
    return parsed_df.where(f"shape = '{shape}'")


def decode_hourly_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel hourly arrays of columnar payloads into typed rows without cleaning them."""
    return payloads.hourly_rows(
        _load_parsed_payloads(spark, data_dir, "columnar")
    ).select(*_ENTRY_COLUMNS, "us_aqi", *POLLUTANTS)


def decode_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel daily weather arrays of columnar payloads into typed rows."""
    return payloads.daily_weather(_load_parsed_payloads(spark, data_dir, "columnar"))


def join_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join columnar readings to daily weather by date, falling back to the payload's first day."""
    hourly_df = payloads.hourly_rows(_load_parsed_payloads(spark, data_dir, "columnar"))
    return hourly_df.where("ts IS NOT NULL").select(
        *_ENTRY_COLUMNS, "weather_from", *WEATHER_COLUMNS
    )


def decode_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode record payload entries into typed rows with the payload's weather and a US AQI."""
    weather_columns = [name for name in WEATHER_COLUMNS if name != "precipitation"]
    hourly_df = payloads.hourly_rows(_load_parsed_payloads(spark, data_dir, "record"))
    return hourly_df.where("ts IS NOT NULL").select(
        *_ENTRY_COLUMNS, *weather_columns, *POLLUTANTS, "aqi", "us_aqi"
    )


def payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned hourly feature rows from columnar and record payloads."""
    tables = Tables(spark, data_dir)
    parsed_df = payloads.parse_payloads(
        deliveries.deduplicate_deliveries(tables.raw_payloads, tables.locations)
    )
    return payloads.feature_rows(payloads.hourly_rows(parsed_df)).select(
        "payload_id", "ts", "city", *VALUE_COLUMNS
    )


def forecast_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each city's latest cached three-hourly weather forecast into typed rows for the feature store."""
    tables = Tables(spark, data_dir)
    weather_df = payloads.forecast_weather_rows(
        payloads.parse_payloads(tables.raw_payloads), tables.locations
    )
    return weather_df.drop("fetched_at", "us_aqi")
