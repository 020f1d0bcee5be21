"""Transform decoded hourly readings: timestamp parsing, AQI conversion, cleaning, daily means and calendar labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from hazecast.functions import aqi
from hazecast.functions.clock import (
    calendar_columns,
    local_date,
    format_local_time,
    parse_instant,
)
from hazecast.operators import cleaning
from hazecast.operators.cities import calendar_zone, with_zone
from hazecast.operators.crowding import HotKeys
from hazecast.operators.labels import targets_by_day
from hazecast.operators.series import SeriesSet
from hazecast.operators.versions import latest_per_key
from hazecast.schemas import CALENDAR_COLUMNS, POLLUTANTS, TARGETS

READING_KEY = ["batch_id", "seq"]
READING_MEASURES = ("us_aqi", "aqi", *POLLUTANTS)


def _with_timestamps(
    readings: DataFrame, locations: DataFrame, hot_cities: HotKeys
) -> DataFrame:
    """Deduplicate readings, then add the city's time zone and the parsed timestamp (null if invalid)."""
    zoned_readings = with_zone(
        readings.dropDuplicates(READING_KEY), locations, hot_cities, READING_KEY
    )
    return zoned_readings.withColumn("ts", parse_instant(col("time_text")))


def _with_row_dates(
    readings: DataFrame, locations: DataFrame, hot_cities: HotKeys
) -> DataFrame:
    """Keep readings with a valid timestamp and add their calendar date as `row_date`."""
    row_date = local_date(col("ts"), calendar_zone(col("provider")))
    return (
        _with_timestamps(readings, locations, hot_cities)
        .where("ts IS NOT NULL")
        .withColumn("row_date", row_date)
    )


def parse_times(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Derive each reading's timestamp, local time and calendar columns. Rows with invalid timestamps are kept."""
    ts = col("ts")
    time_columns = {
        "is_valid": ts.isNotNull(),
        "local_time": format_local_time(ts, col("zone")),
        **calendar_columns(ts, calendar_zone(col("provider"))),
    }
    rows = _with_timestamps(
        readings, locations, HotKeys.of(readings, ["city"])
    ).withColumns(time_columns)
    return rows.select(
        *READING_KEY, "city", "is_valid", "ts", "local_time", *CALENDAR_COLUMNS
    )


def convert_to_us_aqi(readings: DataFrame) -> DataFrame:
    """Compute each reading's US AQI from PM2.5, both with and without the 1-5 index as a fallback."""
    pm2_5 = col("pm2_5")
    return readings.dropDuplicates(READING_KEY).select(
        *READING_KEY,
        aqi.pm25_aqi(pm2_5).alias("pm25_aqi"),
        aqi.between_bands(pm2_5).alias("between_bands"),
        aqi.unified_aqi(pm2_5, col("aqi")).alias("unified_aqi"),
    )


def change_rates(readings: DataFrame) -> DataFrame:
    """Compute each reading's relative change from the previous non-null AQI in its batch, before cleaning."""
    batches = SeriesSet.of(
        readings.select(*READING_KEY, "us_aqi"), ["batch_id"], ["seq"]
    )
    deduplicated = batches.map(
        lambda part: part.holding(part.rows.dropDuplicates(READING_KEY))
    )
    rates = deduplicated.map(cleaning.with_change_rate)
    return rates.rows.select(*READING_KEY, "us_aqi", "previous_aqi", "aqi_change_rate")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Clean each batch independently. Deduplicating by timestamp also removes duplicate readings."""
    parsed = readings.select(
        *READING_KEY,
        "city",
        parse_instant(col("time_text")).alias("ts"),
        *READING_MEASURES,
    )
    batches = SeriesSet.of(
        parsed.where("ts IS NOT NULL"),
        ["batch_id"],
        ["seq"],
        HotKeys.of(readings, ["batch_id"]),
    )
    return batches.map(cleaning.clean, READING_MEASURES).rows.select(
        *parsed.columns, "n_filled"
    )


def _daily_means(dated_readings: DataFrame) -> DataFrame:
    converted_aqi = aqi.unified_aqi(col("pm2_5"), col("aqi"))
    value = when(col("provider") == "record", converted_aqi).otherwise(col("us_aqi"))
    batch_means = (
        dated_readings.withColumn("value", value)
        .groupBy("city", "row_date", "batch_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            count("value").alias("n_values"),
            avg("value").alias("mean_aqi"),
        )
    )
    return latest_per_key(
        batch_means, ["city", "row_date"], ["fetched_at", "batch_id"]
    ).drop("fetched_at")


def daily_means(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Average the raw AQI per city and day, using the most recently fetched batch for that day."""
    return _daily_means(
        _with_row_dates(readings, locations, HotKeys.of(readings, ["city"]))
    )


def with_calendar_targets(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Label each reading with its city's mean AQI for each of the next three calendar days."""
    hot_cities = HotKeys.of(readings, ["city"])
    dated_readings = _with_row_dates(readings, locations, hot_cities)
    rows = dated_readings.select(*READING_KEY, "city", "ts", "row_date")
    labelled = hot_cities.join(
        rows,
        targets_by_day(_daily_means(dated_readings)),
        ["city", "row_date"],
        READING_KEY,
    )
    return labelled.select(*rows.columns, *TARGETS)
