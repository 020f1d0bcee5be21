"""Derived columns and cleaning for hourly rows. Rows are grouped by payload, and each payload is processed independently."""

from collections.abc import Sequence

from pyspark.sql.functions import col, expr, greatest, lit, when

from hazecast.functions.aqi import clip_aqi
from hazecast.functions.numbers import count_nulls, finite_or_null
from hazecast.operators.series import Series
from hazecast.operators.versions import first_per_key

_MIN_DENOMINATOR = 1e-6


def with_change_rate(payloads: Series) -> Series:
    """Add `previous_aqi`, the last known US AQI, and `aqi_change_rate`, the relative change since then."""
    previous_aqi = col("previous_aqi")
    rate = (col("us_aqi") - previous_aqi) / greatest(
        previous_aqi, lit(_MIN_DENOMINATOR)
    )
    with_previous = payloads.with_previous({"previous_aqi": "us_aqi"})
    return with_previous.with_columns(
        {"aqi_change_rate": when(previous_aqi != 0, finite_or_null(rate))}
    )


def deduplicate_timestamps(payloads: Series) -> Series:
    """Keep a payload's first row for each city and timestamp, even if a later one is more complete."""
    keys = dict.fromkeys((*payloads.keys, "city", "ts"))
    return payloads.holding(first_per_key(payloads.rows, list(keys), payloads.order))


def fill_with_medians(payloads: Series, measures: Sequence[str]) -> Series:
    """Impute nulls with the payload's median and count the imputed values in `n_filled`. All-null measures stay null."""
    medians = {f"_median_{name}": col(name) for name in measures}
    null_count = count_nulls(tuple(measures))
    imputed_df = payloads.with_medians(medians).rows.withColumns(
        {
            "n_filled": null_count,
            **{name: expr(f"coalesce({name}, _median_{name})") for name in measures},
        }
    )
    return payloads.holding(
        imputed_df.withColumn("n_filled", col("n_filled") - null_count).drop(*medians)
    )


def clean(payloads: Series, measures: Sequence[str]) -> Series:
    """Deduplicate timestamps, impute nulls, then clip both AQI columns to the valid range."""
    imputed = fill_with_medians(deduplicate_timestamps(payloads), measures)
    return imputed.with_columns(
        {name: clip_aqi(col(name)) for name in ("us_aqi", "aqi")}
    )
