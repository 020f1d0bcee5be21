"""Replace personal identifiers with format-preserving pseudonyms, using Spark SQL expressions and no shuffle.

A pseudonym depends only on the secret and the value. Equal values therefore map to the same pseudonym across documents
and runs, distinct values never collide, and no lookup table is stored. Anyone with the secret can reverse the mapping.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    instr,
    length,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from hazecast.llm.columns import cast_id
from hazecast.llm.feistel import bind, permute
from hazecast.llm.identifiers import FORMATS, IdentifierFormat, interleave

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def pseudonymize(
    docs: DataFrame,
    secret: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    formats: Sequence[IdentifierFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, `n_replaced` and the replaced `spans` for each input row.

    A span has a `kind` and a half-open range of code points in the output text. Values that fail validation, such as
    a wrong Luhn digit or 30 February, are left unchanged. `restore` reverses the mapping. It can only be wrong for a
    card or IBAN next to other digit groups, if its pseudonym happens to pass validation together with those groups.

    Texts are searched in full regardless of length. Null text stays null, and null or empty text has no spans.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input gives an empty result.
    The query plan contains a key derived from the secret, so treat plans and event logs as equally sensitive.
    """
    result = rewrite_identifiers(
        col(text_column).cast("string"), secret, formats, restore
    )
    # Wrap the expression in a generator so it is evaluated once, however its fields are used downstream.
    rewritten_df = docs.select(
        cast_id(id_column).alias("doc_id"), inline(array(result))
    )
    return rewritten_df.select(
        "doc_id", "text", size("spans").alias("n_replaced"), "spans"
    )


def rewrite_identifiers(
    text: Column,
    secret: str,
    formats: Sequence[IdentifierFormat] = FORMATS,
    restore: bool = False,
) -> Column:
    """Return a struct of the rewritten `text` and its `spans`. Every format must contain a digit or an at sign."""
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = "|".join(fmt.search_pattern for fmt in formats)

    def rebuild_text(gaps: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        replacements = transform(
            matches, lambda match: _replace_within(match, key, formats, restore)
        )
        return bind(
            replacements,
            lambda items: _result_struct(
                interleave(gaps, items["value"]), _compute_spans(gaps, items)
            ),
        )

    unchanged = _result_struct(text, array().cast(_SPANS_TYPE))
    return when(
        text.rlike("[0-9@]"), bind(split(text, pattern), rebuild_text)
    ).otherwise(unchanged)


def _result_struct(text: Column, spans: Column) -> Column:
    return struct(text.alias("text"), spans.alias("spans"))


def _is_valid_match(fmt: IdentifierFormat, value: Column) -> Column:
    return when(value.rlike(f"^(?:{fmt.pattern})$"), fmt.is_valid(value))


def _replace_within(
    match: Column, key: str, formats: Sequence[IdentifierFormat], restore: bool
) -> Column:
    """Apply `_replace` to the first valid candidate in a match, adding the character counts `before` and `after` it."""

    def first_valid_candidate(fmt: IdentifierFormat) -> Column:
        return get(
            F.filter(fmt.readings(match), lambda value: _is_valid_match(fmt, value)), 0
        )

    def replace_candidate(value: Column) -> Column:
        offset = instr(match, value) - 1
        margins = offset.alias("before"), (
            length(match) - offset - length(value)
        ).alias("after")

        def overlay_replacement(replacement: Column) -> Column:
            rewritten_match = overlay(
                match, replacement["value"], offset + 1, length(value)
            )
            return struct(
                replacement["kind"].alias("kind"),
                rewritten_match.alias("value"),
                *margins,
            )

        return bind(_replace(value, key, formats, restore), overlay_replacement)

    ambiguous_formats = [fmt for fmt in formats if fmt.readings(match) is not None]
    return bind(
        coalesce(*map(first_valid_candidate, ambiguous_formats), match),
        replace_candidate,
    )


def _replace(
    value: Column, key: str, formats: Sequence[IdentifierFormat], restore: bool
) -> Column:
    """Return a struct of a match's `kind` and pseudonym, or of null and the original match if it is invalid."""
    checks = (when(_is_valid_match(fmt, value), i) for i, fmt in enumerate(formats))

    def replace_with_format(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[IdentifierFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        symbols = dispatch(lambda fmt: fmt.symbols(value))
        radices = dispatch(lambda fmt: fmt.radices(value))
        permuted = bind(
            radices,
            lambda bases: permute(symbols, bases, concat(lit(key), kind), restore),
        )
        pseudonym = bind(
            permuted,
            lambda new_symbols: dispatch(lambda fmt: fmt.write(value, new_symbols)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(pseudonym).alias("value"),
        )

    return bind(coalesce(*checks), replace_with_format)


def _compute_spans(gaps: Column, replacements: Column) -> Column:
    """Compute the spans of the replaced values. Blockwise prefix sums keep this fast for texts with many matches."""
    block_size = 256

    def array_sum(numbers: Column) -> Column:
        return aggregate(numbers, lit(0), lambda acc, x: acc + x)

    def spans_from_lengths(lengths: Column) -> Column:
        block_starts = sequence(lit(0), size(lengths), lit(block_size))
        block_sums = transform(
            block_starts,
            lambda start: array_sum(F.slice(lengths, start + 1, block_size)),
        )

        def spans_from_block_sums(sums: Column) -> Column:
            def build_span(item: Column, index: Column) -> Column:
                block_offset = array_sum(
                    F.slice(sums, 1, (index / block_size).cast("int"))
                )
                end = block_offset + array_sum(
                    F.slice(
                        lengths, index - index % block_size + 1, index % block_size + 1
                    )
                )
                start = end - length(item["value"]) + item["before"]
                end = end - item["after"]
                return struct(
                    item["kind"].alias("kind"), start.alias("start"), end.alias("end")
                )

            return F.filter(
                transform(replacements, build_span),
                lambda span: span["kind"].isNotNull(),
            )

        return bind(block_sums, spans_from_block_sums)

    return bind(
        transform(
            replacements, lambda item, i: length(gaps[i]) + length(item["value"])
        ),
        spans_from_lengths,
    )
