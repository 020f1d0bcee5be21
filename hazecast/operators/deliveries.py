"""Filtering and deduplication of delivered payload files.

`raw_YYYY-MM-DD.json` is a daily archive file. A refetch reuses the same file name.
`range_START_END.json` is a multi-day refresh. Refresh date ranges overlap.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
)

from hazecast.functions.clock import parse_date
from hazecast.operators.cities import with_zone
from hazecast.operators.crowding import HotKeys
from hazecast.operators.payloads import DELIVERY_ORDER
from hazecast.operators.versions import latest_per_key
from hazecast.settings import ROWS_PER_PAYLOAD


def day_file_name(day: Column) -> Column:
    return concat(lit("raw_"), day.cast("string"), lit(".json"))


def file_day() -> Column:
    """Parse the date from a delivery's file name, or return null if it is not a daily file."""
    return parse_date(regexp_extract("file_name", r"\Araw_(.{10})\.json\z", 1))


def named(deliveries: DataFrame, prefix: str = "") -> DataFrame:
    """Filter to completed JSON files whose names start with `prefix`. Files still being written end in `.tmp`."""
    return deliveries.where(
        col("file_name").startswith(prefix) & col("file_name").endswith(".json")
    )


def filter_by_date_range(
    deliveries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to daily files in an inclusive date range. File names sort by date, which enables data skipping."""
    if start_date > end_date:
        raise ValueError(
            f"The range of days starts on {start_date}, after its end on {end_date}."
        )
    in_range = col("file_name").between(
        day_file_name(lit(start_date)), day_file_name(lit(end_date))
    )
    return deliveries.where(in_range & file_day().isNotNull())


def distinct(deliveries: DataFrame) -> DataFrame:
    return deliveries.dropDuplicates(["payload_id"])


def _find_hot_cities(deliveries: DataFrame) -> HotKeys:
    return HotKeys.of(deliveries, ["city"], ROWS_PER_PAYLOAD)


def deliveries_for_cities(deliveries: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the deduplicated deliveries for the given cities."""
    return _find_hot_cities(deliveries).join(
        distinct(deliveries), cities.select("city"), ["city"], ["payload_id"], "inner"
    )


def deduplicate_deliveries(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate deliveries, then join each city's time zone. Duplicates would otherwise all get the same salt."""
    return with_zone(
        distinct(deliveries), locations, _find_hot_cities(deliveries), ["payload_id"]
    )


def latest_delivery_per_file(deliveries: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the latest delivery per city and file name, even if it is corrupt, with the city's time zone."""
    latest = latest_per_key(deliveries, ["city", "file_name"], DELIVERY_ORDER)
    return with_zone(latest, locations, _find_hot_cities(deliveries), ["payload_id"])


def missing_days(
    deliveries: DataFrame, locations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """For each configured city, find the dates in an inclusive range for which no daily file was delivered."""
    dates = sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY"))
    expected = locations.select("city", explode(dates).alias("missing_date"))
    expected = expected.withColumn("file_name", day_file_name(col("missing_date")))
    delivered = (
        filter_by_date_range(deliveries, start_date, end_date)
        .select("city", "file_name")
        .distinct()
    )
    return expected.join(delivered, ["city", "file_name"], "left_anti").select(
        *expected.columns
    )
