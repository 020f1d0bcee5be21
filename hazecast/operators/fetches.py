"""Merging of the two providers' API responses into one archive payload per city and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    posexplode,
    struct,
    to_variant_object,
    transform,
    when,
)

from hazecast.functions.clock import from_epoch_seconds, iso_with_offset
from hazecast.functions.numbers import array_mean
from hazecast.operators.cities import with_settings, with_zone
from hazecast.operators.crowding import HotKeys
from hazecast.operators.versions import latest_per_key
from hazecast.schemas import RECORD_COMPONENTS, RECORD_SOURCE
from hazecast.settings import ROWS_PER_PAYLOAD

CITY_DAY = ["city", "fetch_date"]
_HTTP_OK = 200


def _filter_successful(fetches: DataFrame) -> DataFrame:
    return fetches.where(col("http_status") == _HTTP_OK)


def latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    return latest_per_key(
        _filter_successful(fetches), CITY_DAY, ["fetched_at", "fetch_id"]
    )


def _air_entries() -> Column:
    """Flatten a record fetch's current and forecast readings, in that order, dropping any without a timestamp."""

    def flatten_readings(origin: str, column: str) -> Column:
        def to_entry(reading: Column) -> Column:
            return struct(
                lit(origin).alias("origin"),
                reading["dt"].alias("dt"),
                iso_with_offset(from_epoch_seconds(reading["dt"]), col("zone")).alias(
                    "datetime_iso"
                ),
                reading["main"]["aqi"].alias("aqi"),
                *(
                    reading["components"][name].alias(name)
                    for name in RECORD_COMPONENTS
                ),
            )

        return transform(
            expr(
                f"filter(coalesce({column}, array()), reading -> reading.dt IS NOT NULL)"
            ),
            to_entry,
        )

    return concat(
        flatten_readings("current", "air_now"),
        flatten_readings("forecast", "air_forecast"),
    )


def _weather_record() -> dict[str, Column]:
    """Extract a record fetch's current weather, filling nulls from its forecast. Zero is not treated as missing."""
    current = col("weather_now.main")
    forecast = col("weather_forecast.main")
    return {
        "temp_max": coalesce(
            current["temp_max"], current["temp"], array_max(forecast["temp"])
        ),
        "temp_min": coalesce(
            current["temp_min"], current["temp"], array_min(forecast["temp"])
        ),
        "humidity": coalesce(current["humidity"], array_mean(forecast["humidity"])),
        "pressure": current["pressure"],
        "wind_speed": coalesce(
            "weather_now.wind.speed", array_mean(col("weather_forecast.wind.speed"))
        ),
    }


def _weather_day() -> dict[str, Column]:
    """Map a record fetch's weather to the columnar provider's schema. The record provider omits precipitation."""
    record = _weather_record()
    return {
        "temperature_2m_max": record["temp_max"],
        "temperature_2m_min": record["temp_min"],
        "precipitation_sum": lit(0.0),
        "relative_humidity_2m_mean": col("weather_now.main.humidity"),
        "wind_speed_10m_max": col("weather_now.wind.speed"),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def _to_struct(**fields: Column) -> Column:
    return struct(*_alias_columns(fields))


def air_readings(record_fetches: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode each successful fetch into one row per air quality reading, with the current reading first."""
    hot_keys = HotKeys.of(record_fetches, ["city"], ROWS_PER_PAYLOAD)
    fetches = with_zone(
        _filter_successful(record_fetches), locations, hot_keys, ["fetch_id"]
    )
    entries = fetches.select(
        "fetch_id", "city", posexplode(_air_entries()).alias("seq", "entry")
    )
    ts = from_epoch_seconds(col("entry.dt")).alias("ts")
    value_columns = (
        f"entry.{name}" for name in ("datetime_iso", "aqi", *RECORD_COMPONENTS)
    )
    return entries.select("fetch_id", "seq", "city", "entry.origin", ts, *value_columns)


def weather_records(record_fetches: DataFrame) -> DataFrame:
    """Return one weather record per successful fetch."""
    return _filter_successful(record_fetches).select(
        "fetch_id", "city", *_alias_columns(_weather_record())
    )


def weather_days(record_fetches: DataFrame) -> DataFrame:
    """Return one row of daily weather per city and day, from the latest successful fetch."""
    daily = _filter_successful(record_fetches).select(
        *CITY_DAY, "fetch_id", "fetched_at", *_alias_columns(_weather_day())
    )
    return latest_per_key(daily, CITY_DAY, ["fetched_at", "fetch_id"]).drop(
        "fetched_at"
    )


def requested_days(columnar_fetches: DataFrame, record_fetches: DataFrame) -> DataFrame:
    """Return the distinct city and date pairs requested from either provider, including failed requests."""
    return (
        columnar_fetches.select(*CITY_DAY)
        .union(record_fetches.select(*CITY_DAY))
        .distinct()
    )


def _choose_providers(
    columnar_fetches: DataFrame, record_fetches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join both providers' latest successful responses and select the source fetch for air quality and for weather."""

    def get_latest(provider: str, fetches: DataFrame) -> DataFrame:
        metadata = _to_struct(
            provider=lit(provider),
            fetch_id=col("fetch_id"),
            fetched_at=col("fetched_at"),
        )
        return (
            latest_successful_fetches(fetches)
            .withColumn(provider, metadata)
            .drop("fetch_id", "fetched_at", "http_status")
        )

    joined = get_latest("columnar", columnar_fetches).join(
        get_latest("record", record_fetches), CITY_DAY, "full"
    )
    return with_settings(
        joined, locations, "prefer_columnar", "zone", "lat", "lon"
    ).withColumns(
        {
            "air_call": expr(
                "if(prefer_columnar, coalesce(columnar, record), coalesce(record, columnar))"
            ),
            "weather_call": coalesce("record", "columnar"),
        }
    )


def archive_documents(
    columnar_fetches: DataFrame, record_fetches: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one payload per city and day with a successful fetch, using the air quality provider's schema.

    Air quality comes from the city's preferred provider and weather from the record provider. Each falls
    back to the other provider.
    """
    is_record = col("air_call.provider") == "record"
    day = col("fetch_date").cast("string")

    def select_variant(record: Column, columnar: Column) -> Column:
        return when(is_record, to_variant_object(record)).otherwise(
            to_variant_object(columnar)
        )

    converted_daily = _to_struct(
        time=array(day),
        **{name: array(value) for name, value in _weather_day().items()},
    )
    daily = when(col("weather_call.provider") == "record", converted_daily).otherwise(
        col("weather")
    )
    envelope = {
        "date": day,
        "city": col("city"),
        "lat": col("lat"),
        "lon": col("lon"),
        "fetched_at": greatest("air_call.fetched_at", "weather_call.fetched_at"),
        "source": when(is_record, RECORD_SOURCE),
        "aqi_scale": when(is_record, "1-5"),
        "calls": _to_struct(air=col("air_call"), weather=col("weather_call")),
        "weather": select_variant(
            _to_struct(**_weather_record()), _to_struct(daily=daily)
        ),
        "forecast_list": when(is_record, col("weather_forecast")),
        "air_quality": select_variant(
            _to_struct(hourly=_air_entries()), _to_struct(hourly=col("air"))
        ),
    }
    return _choose_providers(columnar_fetches, record_fetches, locations).select(
        "fetch_date", *_alias_columns(envelope)
    )
