"""Numeric helpers. Missing values are always represented as null: NaN and infinities are converted to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN (which Spark orders above infinity) and infinities with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null if invalid or not finite."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range, preserving nulls, which `least` and `greatest` alone would skip."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def zero_if_below(value: Column, tolerance: float) -> Column:
    """Zero out values whose magnitude is below `tolerance`, to suppress floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), array_size(non_null)
    )


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, ignoring nulls. Two values are averaged, and one is returned as is."""
    median = greatest(least(first, second), least(greatest(first, second), third))
    midrange = (least(first, second, third) + greatest(first, second, third)) / 2
    return when(
        first.isNotNull() & second.isNotNull() & third.isNotNull(), median
    ).otherwise(midrange)


def count_nulls(columns: tuple[str, ...]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({name} IS NULL)" for name in columns))
