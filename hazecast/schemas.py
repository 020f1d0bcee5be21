"""Column groups and explicit schemas. Tables and documents are never read with schema inference."""

from collections.abc import Iterable


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month_of_year", "is_weekend")
CALENDAR_COLUMNS = ("row_date", *CALENDAR_FEATURES)
WEATHER_COLUMNS = (
    "temperature_max",
    "temperature_min",
    "precipitation",
    "humidity",
    "wind_speed",
)
POLLUTANTS = ("pm2_5", "pm10", "ozone", "nitrogen_dioxide")
TARGETS = ("target_aqi_d1", "target_aqi_d2", "target_aqi_d3")
MEASURES = (*WEATHER_COLUMNS, *POLLUTANTS, "us_aqi", "aqi", "aqi_change_rate", *TARGETS)
NUMERIC_COLUMNS = (*CALENDAR_FEATURES, *MEASURES)
VALUE_COLUMNS = (*CALENDAR_COLUMNS, *MEASURES)

# Model input features. The current AQI is excluded to prevent target leakage.
FEATURES = (*CALENDAR_FEATURES, *WEATHER_COLUMNS, *POLLUTANTS)
# Cities without future labels fall back to a persistence model, which uses the current AQI as a feature.
FALLBACK_FEATURES = (*FEATURES, "us_aqi")

STORE_KEY = ("city", "ts")
STORE_VERSION = ("written_at", "row_id")
# Output tables are partitioned on disk by this column.
PARTITION_COLUMN = "utc_date"

# Maps each feature name to the columnar provider's daily array field.
DAILY_WEATHER_FIELDS = {
    "temperature_max": "temperature_2m_max",
    "temperature_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "humidity": "relative_humidity_2m_mean",
    "wind_speed": "wind_speed_10m_max",
}
# The record provider's pollutant fields, and the `source` value that identifies its payloads.
RECORD_COMPONENTS = ("pm2_5", "pm10", "o3", "no2", "so2", "co")
RECORD_SOURCE = "openweather"

_HOURLY_ARRAYS = ("us_aqi", *POLLUTANTS)
_VALUE_COLUMNS_DDL = f"row_date DATE, {columns_ddl(CALENDAR_FEATURES, 'INT')}, {columns_ddl(MEASURES, 'DOUBLE')}"
_FETCH_METADATA_DDL = "fetch_id BIGINT, city STRING, fetch_date DATE, fetched_at TIMESTAMP, http_status INT"
_AIR_LIST_TYPE = f"ARRAY<STRUCT<dt BIGINT, main STRUCT<aqi INT>, components STRUCT<{columns_ddl(RECORD_COMPONENTS, 'DOUBLE')}>>>"

METRICS_TYPE = "STRUCT<model STRING, rmse DOUBLE, mae DOUBLE, r2 DOUBLE>"

LOCATIONS = """
    city STRING, lat DOUBLE, lon DOUBLE, tz STRING, reference_aqi DOUBLE,
    calibrate BOOLEAN, scale_1_5 BOOLEAN, prefer_columnar BOOLEAN"""

RAW_PAYLOADS = "payload_id BIGINT, city STRING, file_name STRING, fetched_at TIMESTAMP, body STRING"

COLUMNAR_FETCHES = f"""{_FETCH_METADATA_DDL},
    air STRUCT<time ARRAY<STRING>, {columns_ddl(_HOURLY_ARRAYS, "ARRAY<DOUBLE>")}>,
    weather STRUCT<time ARRAY<STRING>, {columns_ddl(DAILY_WEATHER_FIELDS.values(), "ARRAY<DOUBLE>")}>"""

RECORD_FETCHES = f"""{_FETCH_METADATA_DDL},
    weather_now STRUCT<
        main STRUCT<temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, humidity DOUBLE, pressure DOUBLE>,
        wind STRUCT<speed DOUBLE>>,
    weather_forecast ARRAY<STRUCT<
        dt_txt STRING,
        main STRUCT<temp DOUBLE, temp_max DOUBLE, temp_min DOUBLE, humidity DOUBLE>,
        wind STRUCT<speed DOUBLE>>>,
    air_now {_AIR_LIST_TYPE},
    air_forecast {_AIR_LIST_TYPE}"""

HOURLY_READINGS = f"""
    batch_id BIGINT, seq INT, city STRING, provider STRING, fetched_at TIMESTAMP, time_text STRING,
    us_aqi DOUBLE, aqi DOUBLE, {columns_ddl(POLLUTANTS, "DOUBLE")}"""

FEATURE_STORE = f"row_id BIGINT, city STRING, ts TIMESTAMP, written_at TIMESTAMP, {_VALUE_COLUMNS_DDL}"

FEATURE_UPDATES = f"""
    update_id BIGINT, load_id BIGINT, city STRING, ts TIMESTAMP, fetched_at TIMESTAMP,
    supplied ARRAY<STRING>, {_VALUE_COLUMNS_DDL}"""

# The columns on the last line are populated by this library's training jobs and are null in external entries.
MODEL_REGISTRY = f"""
    model_id BIGINT, city STRING, horizon INT, model_version STRING, model_path STRING,
    created_at TIMESTAMP, promoted BOOLEAN, metrics {METRICS_TYPE}, all_models_comparison ARRAY<{METRICS_TYPE}>,
    feature_names ARRAY<STRING>, weights ARRAY<DOUBLE>, intercept DOUBLE,
    model_format STRING, run_id BIGINT, label_source STRING, n_train BIGINT, registered_as STRING, checksum BIGINT"""

HOLDOUT_SCORES = """
    run_id BIGINT, city STRING, horizon INT, candidate STRING, ts TIMESTAMP, actual DOUBLE, predicted DOUBLE"""

ALERT_LOG = "alert_id BIGINT, city STRING, aqi DOUBLE, forecast_date STRING, message STRING, created_at TIMESTAMP"

# Schemas for the two JSON payload formats. Measures are declared as strings because providers send quoted
# numbers and non-numeric placeholders, and one such value must not break parsing of the others.
COLUMNAR_PAYLOAD = f"""STRUCT<
    weather STRUCT<daily STRUCT<{columns_ddl(("time", *DAILY_WEATHER_FIELDS.values()), "ARRAY<STRING>")}>>,
    air_quality STRUCT<hourly STRUCT<{columns_ddl(("time", *_HOURLY_ARRAYS), "ARRAY<STRING>")}>>>"""

RECORD_PAYLOAD = """STRUCT<
    weather STRUCT<temp_max STRING, temp_min STRING, humidity STRING, wind_speed STRING>,
    forecast_list ARRAY<STRUCT<
        dt_txt STRING, main STRUCT<temp_max STRING, temp_min STRING, humidity STRING>, wind STRUCT<speed STRING>>>,
    air_quality STRUCT<hourly ARRAY<STRUCT<
        datetime_iso STRING, timestamp STRING, aqi STRING, pm2_5 STRING, pm10 STRING, o3 STRING, no2 STRING>>>>"""
