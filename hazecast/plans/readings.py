"""Query plans for decoded hourly readings: timestamp parsing, AQI conversion, cleaning and calendar-day targets."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import readings
from hazecast.sources.tables import Tables


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format ISO strings into timestamps, local times and calendar features."""
    tables = Tables(spark, data_dir)
    return readings.parse_times(tables.hourly_readings, tables.locations)


def pm25_to_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert PM2.5 to the 0-500 AQI scale, using the provider's 1-5 index as a fallback."""
    return readings.convert_to_us_aqi(Tables(spark, data_dir).hourly_readings)


def aqi_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's relative change from the previous non-null AQI in its batch."""
    return readings.change_rates(Tables(spark, data_dir).hourly_readings)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings with invalid or duplicate timestamps, impute nulls and clip the AQI within each batch."""
    return readings.clean_readings(Tables(spark, data_dir).hourly_readings)


def daily_mean_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI per city and day from the uncleaned readings in that day's latest fetch."""
    tables = Tables(spark, data_dir)
    return readings.daily_means(tables.hourly_readings, tables.locations)


def calendar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its city's mean AQI for each of the next three calendar days."""
    tables = Tables(spark, data_dir)
    return readings.with_calendar_targets(tables.hourly_readings, tables.locations)
