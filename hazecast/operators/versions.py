"""Deduplicate and filter rows by key."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

# Broadcasting this many keys as 8-byte hashes takes a few megabytes.
MAX_BROADCAST_KEYS = 500_000

# Larger key sets use a Bloom filter of 64-bit words. False positive rate: under 1% at 4 keys per word, about 50% at 32.
_MAX_FILTER_WORDS = 1_000_000
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row in the given order.

    Spark applies this limit both before and after the shuffle, so each key shuffles at most
    one row per input partition, however many rows it has.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `version_columns`. Nulls count as oldest."""
    return first_per_key(
        rows, keys, [desc_nulls_last(name) for name in version_columns]
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small. Spark cannot estimate its size after a filter."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Drop most rows with no match in `keys` to shrink a later shuffle. `n_keys` is an upper bound on the key count.

    This is only an optimisation: false positives grow with the key count, and past tens of millions no row is dropped.
    """
    if n_keys > _MAX_KEYS_PER_WORD * _MAX_FILTER_WORDS:
        return rows
    fingerprint = xxhash64(*keys.columns)
    if n_keys <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(keys.select(fingerprint.alias("_wanted")))
        return rows.join(key_hashes, fingerprint == col("_wanted"), "left_semi")

    word_index, mask = _bloom_filter_bits(
        fingerprint, min(math.ceil(n_keys / _KEYS_PER_WORD), _MAX_FILTER_WORDS)
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom_filter,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _bloom_filter_bits(fingerprint: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits in that word."""
    positions = (
        shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return pmod(shiftright(fingerprint, 18), lit(n_words)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
