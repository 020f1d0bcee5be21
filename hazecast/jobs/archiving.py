"""Jobs that run before loading: archiving provider responses and validating landed payloads."""

from pyspark.sql import DataFrame

from hazecast.operators import fetches, payloads
from hazecast.operators.deliveries import distinct
from hazecast.sources.archive import DailyArchive
from hazecast.sources.logs import Quarantine
from hazecast.sources.workspace import materialize


def archive_fetches(
    columnar_fetches: DataFrame,
    record_fetches: DataFrame,
    locations: DataFrame,
    archive: DailyArchive,
) -> DataFrame:
    """Archive one payload per city and day with a response, and summarize the archived data for every requested day.

    Days with no response from either provider have nulls in all non-key columns.
    """
    archive.add(fetches.archive_documents(columnar_fetches, record_fetches, locations))
    first_temp_max_expr = "get(columnar.weather.daily.temperature_2m_max, 0)"
    archived = payloads.with_shape(archive.deliveries()).selectExpr(
        *fetches.CITY_DAY,
        "file_name",
        "calls.air.provider AS air_provider",
        "calls.air.fetch_id AS air_fetch_id",
        "calls.weather.provider AS weather_provider",
        "calls.weather.fetch_id AS weather_fetch_id",
        "coalesce(array_size(record.air_quality.hourly), array_size(columnar.air_quality.hourly.time), 0) AS n_entries",
        f"double(coalesce(record.weather.temp_max, {first_temp_max_expr})) AS temperature_max",
    )
    return fetches.requested_days(columnar_fetches, record_fetches).join(
        archived, fetches.CITY_DAY, "left"
    )


def validate_payloads(deliveries: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return a validation result for each delivery, and quarantine those that cannot produce rows."""
    columns = (
        "payload_id",
        "city",
        "file_name",
        "shape",
        "verdict",
        "n_entries",
        "n_bad_times",
    )
    validated = payloads.screen(distinct(deliveries)).select(
        *columns, "fetched_at", "reason", "body"
    )
    results = materialize(validated, "verdicts")
    quarantine.append_missing(results.where(payloads.is_rejected()))
    return results.select(*columns)
