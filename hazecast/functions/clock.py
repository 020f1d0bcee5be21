"""Timestamp parsing and time zone conversion. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    length,
    lit,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_make_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET_PATTERN = r"Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00)"

# Zone ids that Spark accepts but that are not IANA names: offsets and abbreviations.
_NON_IANA_ZONE_PATTERN = r"\A((UTC?|GMT)?[+-]|SystemV/|(?!CET|EET|EST|GMT|HST|MET|MST|PRC|ROK|UCT|UTC|WET)[A-Z]{3}\z)"

# Epoch-second bounds for the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with optional seconds and optional `Z` or offset (default UTC). Return null if invalid."""
    has_seconds = substring(text, 17, 1) == ":"
    has_zone = ~length(text).isin(16, 19)
    normalized = concat(
        substring(text, 1, 16),
        when(has_seconds, "").otherwise(":00"),
        substring(text, 17, 9),
        when(has_zone, "").otherwise("Z"),
    )
    return when(
        text.rlike(
            rf"\A{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d)?({_UTC_OFFSET_PATTERN})?\z"
        ),
        normalized.try_cast("timestamp"),
    )


def parse_utc_time(text: Column) -> Column:
    """Strictly parse `YYYY-MM-DD HH:MM:SS` as UTC. Return null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse a `YYYY-MM-DD` calendar date. Return null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null if out of range."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def zone_or_utc(name: Column) -> Column:
    """Return `name` if it exactly matches an IANA time zone, otherwise `UTC`."""
    is_known_zone = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return when(is_known_zone & ~name.rlike(_NON_IANA_ZONE_PATTERN), name).otherwise(
        "UTC"
    )


def to_local_timestamp(instant: Column, zone: Column) -> Column:
    """Convert an instant to wall-clock time in `zone`, as a `TIMESTAMP_NTZ`."""
    micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def local_date(instant: Column, zone: Column) -> Column:
    return utc_date(from_utc_timestamp(instant, zone))


def epoch_hour(instant: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def add_hours(instant: Column, hours: Column | int) -> Column:
    """Add elapsed hours to an instant, regardless of DST transitions."""
    return timestamp_micros(
        unix_micros(instant) + lit(hours).cast("bigint") * MICROS_PER_HOUR
    )


def format_local_time(instant: Column, zone: Column) -> Column:
    """Format an instant as `YYYY-MM-DD HH:MM:SS` in `zone`."""
    return substring(to_local_timestamp(instant, zone).cast("string"), 1, 19)


def iso_with_offset(instant: Column, zone: Column) -> Column:
    """Format an instant as `YYYY-MM-DDTHH:MM:SS` in `zone`, followed by its UTC offset as `+HH:MM` or `-HH:MM`."""
    offset_seconds = unix_seconds(from_utc_timestamp(instant, zone)) - unix_seconds(
        instant
    )
    offset_minutes = floor(F.abs(offset_seconds) / 60)
    return concat(
        translate(format_local_time(instant, zone), " ", "T"),
        when(offset_seconds < 0, "-").otherwise("+"),
        format_string("%02d:%02d", floor(offset_minutes / 60), offset_minutes % 60),
    )


def calendar_columns(instant: Column, zone: Column) -> dict[str, Column]:
    """Derive the five calendar columns for an instant in `zone`. Monday is day 0."""
    local_ts = from_utc_timestamp(instant, zone)
    day = utc_date(local_ts)
    return {
        "row_date": day,
        "hour_of_day": pmod(epoch_hour(local_ts), lit(24)).cast("int"),
        "day_of_week": weekday(day),
        "month_of_year": month(day),
        "is_weekend": (weekday(day) >= 5).cast("int"),
    }


def time_labels(instant: Column, zone: Column) -> dict[str, Column]:
    """Return the forecast display columns: local date, `HH:MM` time and English weekday name."""
    day = local_date(instant, zone)
    return {
        "local_date": day,
        "local_time": substring(format_local_time(instant, zone), 12, 5),
        "day_name": date_format(day, "EEEE"),
    }
