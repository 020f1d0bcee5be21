"""Transform raw JSON payloads from either provider into hourly feature rows.

Each payload arrives as one row, which bounds the size of everything derived from it.
Windows over a payload therefore always fit in one task, and they reuse the shuffle that selected the deliveries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from hazecast import schemas
from hazecast.functions.aqi import unified_aqi
from hazecast.functions.clock import (
    calendar_columns,
    local_date,
    parse_date,
    parse_instant,
    parse_utc_time,
    utc_date,
)
from hazecast.functions.numbers import parse_number
from hazecast.operators import cleaning
from hazecast.operators.cities import calendar_zone, with_settings
from hazecast.operators.series import Series
from hazecast.operators.versions import latest_per_key
from hazecast.schemas import (
    CALENDAR_COLUMNS,
    DAILY_WEATHER_FIELDS,
    MEASURES,
    POLLUTANTS,
    TARGETS,
    VALUE_COLUMNS,
    WEATHER_COLUMNS,
)

# Deliveries are selected either by id or by city and file name. Both shuffles co-locate rows that share this key.
PAYLOAD_KEY = ("payload_id", "city", "file_name")
DELIVERY_ORDER = ("fetched_at", "payload_id")

# Source expressions for each entry field, as (columnar payload, record payload).
_ENTRY_FIELDS = {
    "time": (
        "arrays.time",
        "transform(records, r -> coalesce(nullif(r.datetime_iso, ''), r.timestamp))",
    ),
    "us_aqi": ("arrays.us_aqi", "NULL"),
    "aqi": ("NULL", "records.aqi"),
    "pm2_5": ("arrays.pm2_5", "records.pm2_5"),
    "pm10": ("arrays.pm10", "records.pm10"),
    "ozone": ("arrays.ozone", "records.o3"),
    "nitrogen_dioxide": ("arrays.nitrogen_dioxide", "records.no2"),
}
_RECORD_WEATHER_FIELDS = {
    "temperature_max": "temp_max",
    "temperature_min": "temp_min",
    "humidity": "humidity",
    "wind_speed": "wind_speed",
}
_FORECAST_WEATHER_FIELDS = {
    "temperature_max": "main.temp_max",
    "temperature_min": "main.temp_min",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
}


def _pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown, so filters do not re-evaluate it."""
    return explode(array(value))


def with_shape(deliveries: DataFrame) -> DataFrame:
    """Detect the payload's `shape` and parse its body into `columnar` or `record` using the matching schema.

    All three columns are null if the body is not a single complete JSON object.
    """
    # Duplicate keys are valid JSON and the last value wins. Spark only exposes this as a session setting.
    deliveries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser stops after one value. To detect trailing content, append a sentinel and check that it comes next.
    sentinel = xxhash64("body")
    wrapped_json = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    )
    header = try_variant_get("_json", "$[0]", "STRUCT<source STRING>")
    is_object = header.isNotNull() & (
        try_variant_get("_json", "$[1]", "BIGINT") == sentinel
    )
    shape = when(
        is_object,
        when(header["source"] == schemas.RECORD_SOURCE, "record").otherwise("columnar"),
    )
    schema_by_shape = {
        "columnar": schemas.COLUMNAR_PAYLOAD,
        "record": schemas.RECORD_PAYLOAD,
    }
    bodies = {
        name: when(col("shape") == name, try_variant_get("_json", "$[0]", schema))
        for name, schema in schema_by_shape.items()
    }
    parsed = deliveries.withColumn("_json", _pushdown_barrier(wrapped_json)).withColumn(
        "shape", shape
    )
    return parsed.withColumns(bodies).drop("_json")


def _weather_days() -> Column:
    def parse_day(date_text: Column, index: Column) -> Column:
        values = (
            parse_number(get(f"columnar.weather.daily.{field}", index)).alias(name)
            for name, field in DAILY_WEATHER_FIELDS.items()
        )
        return struct(parse_date(date_text).alias("weather_date"), *values)

    return transform("columnar.weather.daily.time", parse_day)


def parse_payloads(deliveries: DataFrame) -> DataFrame:
    """Normalize both payload shapes to a common schema, with one row per delivery. Malformed bodies never raise.

    Adds `shape` (null if the body is not a single JSON object), `entries` (the hourly values, as strings),
    `days` (a columnar payload's daily weather), and a record payload's `weather` and `forecast_list`.
    """
    arrays = {
        name: f"coalesce({columnar}, {record}, array())"
        for name, (columnar, record) in _ENTRY_FIELDS.items()
    }
    entry_type = f"ARRAY<STRUCT<{schemas.columns_ddl(arrays, 'STRING')}>>"
    entries = f"CAST(slice(arrays_zip({', '.join(arrays.values())}), 1, size({arrays['time']})) AS {entry_type})"
    weather = (
        parse_number(col(f"record.weather.{f}")).alias(name)
        for name, f in _RECORD_WEATHER_FIELDS.items()
    )
    common_columns = {
        "entries": expr(entries),
        "days": _weather_days(),
        "weather": struct(*weather),
        "forecast_list": col("record.forecast_list"),
    }
    hourly = {
        "arrays": col("columnar.air_quality.hourly"),
        "records": col("record.air_quality.hourly"),
    }
    return (
        with_shape(deliveries)
        .withColumns(hourly)
        .withColumns(common_columns)
        .drop("columnar", "record", *hourly)
    )


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Validate payloads, adding `n_entries`, `n_bad_times`, `verdict` (`corrupt`, `empty` or `ok`) and any rejection `reason`."""
    is_parsed = col("shape").isNotNull()
    invalid_times = F.filter("entries.time", lambda text: parse_instant(text).isNull())
    with_counts = parsed.withColumn("n_entries", when(is_parsed, array_size("entries")))
    with_counts = with_counts.withColumn(
        "n_bad_times", _pushdown_barrier(when(is_parsed, array_size(invalid_times)))
    )
    no_valid_time = col("n_entries") == col("n_bad_times")
    reason = (
        when(coalesce(octet_length("body"), lit(0)) == 0, "the body is missing")
        .when(~is_parsed, "the body is not one complete JSON object")
        .when(col("n_entries") == 0, "there are no hourly entries")
        .when(no_valid_time, "no hourly entry has a valid time")
    )
    verdict = when(~is_parsed, "corrupt").when(no_valid_time, "empty").otherwise("ok")
    return with_counts.withColumns({"verdict": verdict, "reason": reason})


def screen(deliveries: DataFrame) -> DataFrame:
    """Parse and validate deliveries. Only rejected deliveries keep their `body`, so they can be quarantined."""
    validated = with_verdict(parse_payloads(deliveries))
    return validated.withColumn("body", when(is_rejected(), col("body")))


def is_rejected() -> Column:
    return col("verdict") != "ok"


def daily_weather(parsed: DataFrame) -> DataFrame:
    """Explode each columnar payload's daily weather into one row per day."""
    days = parsed.select(
        "payload_id", "city", posexplode_outer("days").alias("seq", "day")
    )
    return days.where("seq IS NOT NULL").select("payload_id", "seq", "city", "day.*")


def hourly_rows(parsed: DataFrame) -> DataFrame:
    """Explode hourly entries into typed rows with weather and a US AQI. `ts` is null for invalid timestamps.

    Columnar entries use the weather for their UTC date, falling back to the payload's first day;
    `weather_from` records which was used. Record entries use the payload's single weather record.
    """
    entries = parsed.select(
        "*", posexplode_outer("entries").alias("seq", "entry")
    ).where("seq IS NOT NULL")
    numeric_columns = {
        name: parse_number(col(f"entry.{name}"))
        for name in ("us_aqi", "aqi", *POLLUTANTS)
    }
    typed = entries.withColumns(
        {"ts": parse_instant(col("entry.time")), **numeric_columns}
    )
    matched = typed.withColumn(
        "_day_no", array_position("days.weather_date", utc_date(col("ts"))).cast("int")
    )

    day = expr("get(days, greatest(_day_no - 1, 0))")
    converted_aqi = unified_aqi(col("pm2_5"), col("aqi"))
    derived_columns = {
        **{name: day[name] for name in WEATHER_COLUMNS},
        **{
            name: coalesce(day[name], f"weather.{name}")
            for name in _RECORD_WEATHER_FIELDS
        },
        "weather_from": when(col("_day_no") > 0, "date")
        .when(day.isNotNull(), "first")
        .otherwise("none"),
        "us_aqi": when(col("shape") == "record", converted_aqi).otherwise(
            col("us_aqi")
        ),
    }
    return matched.withColumns(derived_columns).drop(
        "body", "entries", "entry", "days", "weather", "forecast_list", "_day_no"
    )


def feature_rows(hourly: DataFrame) -> DataFrame:
    """Build one cleaned feature row per payload and timestamp. The hourly rows must include their city's `zone`.

    The change rate is computed before cleaning, so it reflects the provider's raw values.
    """
    measures = [name for name in MEASURES if name not in TARGETS]
    payloads = Series(hourly.where("ts IS NOT NULL"), PAYLOAD_KEY, ("seq",))
    cleaned = cleaning.clean(cleaning.with_change_rate(payloads), measures)
    features = cleaned.with_columns(
        {
            **calendar_columns(col("ts"), calendar_zone(col("shape"))),
            **dict.fromkeys(TARGETS, lit(None).cast("double")),
        }
    )
    return features.rows.select(
        "payload_id", "ts", "city", *VALUE_COLUMNS, "shape", "file_name", "fetched_at"
    )


def own_day_means(hourly: DataFrame, day: Column) -> DataFrame:
    """Average the raw AQI per city and date, using only entries on the `day` their payload was fetched for."""
    row_date = local_date(col("ts"), calendar_zone(col("shape")))
    same_day_rows = hourly.withColumn("row_date", row_date).where(
        col("row_date") == day
    )
    return same_day_rows.groupBy("city", "row_date").agg(
        avg("us_aqi").alias("mean_aqi")
    )


def forecast_weather_rows(parsed: DataFrame, locations: DataFrame) -> DataFrame:
    """Build future rows from each city's latest three-hourly weather forecast, leaving the AQI null for prediction."""
    forecasts = parsed.where("size(forecast_list) > 0").select(
        "city", *DELIVERY_ORDER, "forecast_list"
    )
    latest_forecasts = with_settings(
        latest_per_key(forecasts, ["city"], DELIVERY_ORDER), locations, "zone"
    )
    steps = latest_forecasts.select(
        "*", posexplode("forecast_list").alias("seq", "step")
    )
    valid_steps = steps.withColumn("ts", parse_utc_time(col("step.dt_txt"))).where(
        "ts IS NOT NULL"
    )
    values = {
        **calendar_columns(col("ts"), col("zone")),
        **{
            name: parse_number(col(f"step.{field}"))
            for name, field in _FORECAST_WEATHER_FIELDS.items()
        },
        "us_aqi": lit(None).cast("double"),
    }
    rows = latest_per_key(valid_steps, ["city", "ts"], ["seq"]).withColumns(values)
    return rows.select(
        "city",
        "ts",
        *DELIVERY_ORDER,
        *CALENDAR_COLUMNS,
        *_FORECAST_WEATHER_FIELDS,
        "us_aqi",
    )
