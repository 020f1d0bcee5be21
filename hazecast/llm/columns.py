"""Shared column expressions for reading a row's id, text or vector, regardless of the rest of the schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cast_id(column: str) -> Column:
    return col(column).cast("long")


def clean_text(column: str) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key(column: str) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(coalesce(col(column).cast("string"), lit("")))


def clean_vector(df: DataFrame, column: str) -> Column:
    """Return the vector, or null if it is empty or contains a null or non-finite value.

    Float arrays stay single precision to save space.
    """
    is_float32 = df.select(column).dtypes[0][1] == "array<float>"
    vector = col(column).cast("array<float>" if is_float32 else "array<double>")
    return when(
        (size(vector) > 0) & forall(vector, lambda value: F.abs(value) < float("inf")),
        vector,
    )


def uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on `columns`, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
