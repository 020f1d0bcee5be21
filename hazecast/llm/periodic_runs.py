"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

Generated and scraped texts contain such repetition loops, and a model trained on them learns to reproduce them.
Each text is processed once within its partition, so there is no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hazecast.llm.batches import slice_by_bytes
from hazecast.llm.columns import WORD_PATTERN, cast_id, clean_text
from hazecast.llm.square_catching import MIN_RUN_LENGTH, Run, detect_runs
from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 12

_RUN_RESULT_SCHEMA = """
    n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, n_dropped BIGINT, text STRING
"""


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the periodic runs in each document.

    Returns one row per input row: `doc_id`, `n_words`, `runs`, and `text` with the `n_dropped` repeated words removed.

    A run is a maximal periodic span of at least `min_words` words and two periods. It has a `start` (0-based word
    offset), a `length` and its smallest `period`. Runs may overlap or nest, and are sorted by start and then period.
    A word is dropped, with its preceding whitespace, if it falls after the first period of any run. Words are
    compared exactly, and texts are never truncated. A null text is treated as empty and has no runs. Duplicate rows
    and null ids pass through, other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        cast_id(id_column).alias("doc_id"), clean_text(text_column).alias("text")
    )
    return texts.withColumn("found", _detect_runs(col("text"), min_words)).selectExpr(
        "doc_id",
        "found.n_words",
        "found.runs",
        "found.n_dropped",
        "coalesce(found.text, text) AS text",
    )


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Collapse each run to its first period, keeping all rows and columns. Nulls and texts without runs are unchanged."""
    return docs.withColumn(
        text_column,
        coalesce(_detect_runs(clean_text(text_column), min_words)["text"], text_column),
    )


def _detect_runs(text: Column, min_words: int) -> Column:
    """Return a struct column of run detection results.

    Its `text` field is null when there are no runs, which avoids serializing most texts back from the Python worker.
    """
    if min_words < MIN_RUN_LENGTH:
        raise ValueError(f"Runs must be at least {MIN_RUN_LENGTH} words long.")
    result_type = to_arrow_type(StructType.fromDDL(_RUN_RESULT_SCHEMA))

    def process_text(text_scalar: pa.Scalar, word_ids: list[int]) -> tuple:
        runs = sorted(
            detect_runs(word_ids, min_words), key=lambda run: (run.start, run.period)
        )
        return (
            len(word_ids),
            runs,
            *(_collapse_runs(text_scalar.as_py(), runs) if runs else (0, None)),
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded_texts = (
                word_ids
                for rows in slice_by_bytes(texts)
                for word_ids in _encode_words(texts[rows])
            )
            yield pa.array(map(process_text, texts, encoded_texts), result_type)

    return arrow_udf(process_batches, _RUN_RESULT_SCHEMA)(text)


def _encode_words(texts: pa.Array) -> Iterator[list[int]]:
    """Dictionary-encode each text's words as integer ids."""
    tokens = pc.ascii_split_whitespace(texts)
    # Splitting produces an empty token for leading or trailing whitespace.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_ids = pc.dictionary_encode(tokens.flatten()).indices.to_numpy()
    return (
        word_ids[start:end][is_word[start:end]].tolist()
        for start, end in pairwise(tokens.offsets.to_pylist())
    )


def _collapse_runs(text: str, runs: list[Run]) -> tuple[int, str]:
    word_ends = np.fromiter(
        (word.end() for word in re.finditer(WORD_PATTERN, text)), np.int64
    )
    depth_deltas = np.zeros(len(word_ends) + 1, np.int64)
    for start, length, period in runs:
        depth_deltas[start + period] += 1
        depth_deltas[start + length] -= 1
    is_dropped = depth_deltas.cumsum() > 0
    boundaries = [0, *word_ends[is_dropped[:-1] != is_dropped[1:]], len(text)]
    return int(is_dropped.sum()), "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
