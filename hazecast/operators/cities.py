"""Per-city settings, with defaults for cities missing from the locations table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from hazecast.functions.clock import zone_or_utc
from hazecast.operators.crowding import HotKeys
from hazecast.operators.series import Series
from hazecast.settings import DEFAULT_REFERENCE_AQI

DEFAULT_CITY_SETTINGS = {
    "zone": "UTC",
    "reference_aqi": DEFAULT_REFERENCE_AQI,
    "calibration_level": DEFAULT_REFERENCE_AQI,
    "scale_1_5": False,
    "prefer_columnar": True,
    "lat": None,
    "lon": None,
}


def listed_cities(locations: DataFrame, *settings: str) -> DataFrame:
    """Select `city` and the requested settings. `calibration_level` is null where calibration is disabled."""
    derived = {
        "zone": lambda: zone_or_utc(col("tz")),
        "calibration_level": lambda: expr(
            "if(calibrate AND reference_aqi > 0, reference_aqi, NULL)"
        ),
    }
    return locations.select(
        "city",
        *(derived[name]().alias(name) if name in derived else name for name in settings)
    )


def _settings_lookup(locations: DataFrame, settings: Sequence[str]) -> DataFrame:
    return listed_cities(locations, *settings).withColumn("_listed", lit(True))


def _with_defaults(joined_df: DataFrame, settings: Sequence[str]) -> DataFrame:
    setting_exprs = {
        name: when(col("_listed"), col(name)).otherwise(DEFAULT_CITY_SETTINGS[name])
        for name in settings
    }
    return joined_df.withColumns(setting_exprs).drop("_listed")


def with_settings(df: DataFrame, locations: DataFrame, *settings: str) -> DataFrame:
    """Add settings to a table that has few rows per city.

    `locations` grows with the data, so there is no broadcast hint. Spark broadcasts it automatically while it is small.
    """
    return _with_defaults(
        df.join(_settings_lookup(locations, settings), "city", "left"), settings
    )


def history_with_settings(
    history: Series, locations: DataFrame, *settings: str
) -> DataFrame:
    """Add settings to every row of each city's history."""
    return _with_defaults(
        history.join(_settings_lookup(locations, settings)).rows, settings
    )


def with_zone(
    df: DataFrame, locations: DataFrame, hot_keys: HotKeys, salt_columns: Sequence[str]
) -> DataFrame:
    """Add `zone` to a table that is skewed toward the cities in `hot_keys`."""
    return _with_defaults(
        hot_keys.join(
            df, _settings_lookup(locations, ["zone"]), ["city"], salt_columns
        ),
        ["zone"],
    )


def calendar_zone(provider: Column) -> Column:
    """Return the city's time zone for the `record` provider, which reports local times, and UTC for all others."""
    return when(provider == "record", col("zone")).otherwise("UTC")
