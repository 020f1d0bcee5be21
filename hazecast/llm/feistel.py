"""A keyed permutation of mixed-radix numerals, implemented as a Spark SQL expression.

Uses an alternating Feistel network with symbol-wise addition (Bellare, Rogaway and Spies, 2010). The two halves are
the even and odd positions. Each round adds a keyed SHA-256 hash of one half to the other, modulo the radix at each
position. This preserves the numeral's format, and the rounds can be undone in reverse order.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

ROUNDS = 10


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Encrypt an integer array, or decrypt it if `inverse` is set. Input and output elements are below their radix."""

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_index) % 2 == 1)
        message = concat_ws(
            ":",
            key,
            round_index,
            size(state),
            array_join(other_half.cast("array<string>"), ","),
        )

        def add_offsets(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                offset = pmod(xxhash64(digest, index), radices[index]).cast("int")
                shifted = pmod(
                    symbol - offset if inverse else symbol + offset, radices[index]
                )
                return when((index + round_index) % 2 == 0, shifted).otherwise(symbol)

            return transform(state, shift_symbol)

        # Hash twice with the key to prevent length-extension attacks.
        return bind(sha2(concat(key, sha2(message, 256)), 256), add_offsets)

    round_indices = range(ROUNDS)
    return aggregate(
        lit(list(reversed(round_indices) if inverse else round_indices)),
        symbols,
        apply_round,
    )
