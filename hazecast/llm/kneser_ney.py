"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), trained in Spark and stored in sorted arrays."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
)

from hazecast.llm.batches import (
    releasing_memory,
    hash_sequences,
    slice_by_bytes,
    sliding_windows,
)
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import Writer, materialize

register_pickle_by_value(__name__)

SYMBOLS_AT_ONCE = 1 << 20

_SPACE = ord(" ")
# Surprisal is quantized to this resolution so that sums are exact and independent of summation order.
_STEPS_PER_BIT = 1 << 24


class Grams(NamedTuple):
    """A chunk of text: its `distinct` n-grams as rows of code points, and each position's n-gram and text index."""

    distinct: np.ndarray
    gram_at: np.ndarray
    text_at: np.ndarray

    def only(self, mask: np.ndarray) -> "Grams":
        """Filter to the distinct n-grams selected by `mask` and the positions where they occur."""
        position_mask = mask[self.gram_at]
        new_indices = np.cumsum(mask, dtype=np.int32) - 1
        return Grams(
            self.distinct[mask],
            new_indices[self.gram_at[position_mask]],
            self.text_at[position_mask],
        )


def character_ngrams(texts: Sequence[str], order: int) -> Iterator[Grams]:
    """Yield the n-gram ending at each symbol, in chunks of bounded size. Texts without letters are skipped.

    Symbols are lowercase letters, combining marks, and a single space replacing the separators after each word.
    """
    lengths = np.array([len(text) + order for text in texts])
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer(
        "".join(f"{' ' * (order - 1)}{text} " for text in texts).encode("utf-32-le"),
        np.uint32,
    )

    symbol_map = np.full(codes.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(codes.max() + 1, bool)
    for code in pc.unique(codes).to_pylist():
        is_letter[code] = chr(code).isalpha()
        if category(chr(code))[0] in "LM":
            symbol_map[code] = ord(chr(code).lower()[0])
    symbols = symbol_map[codes]

    in_word = (symbols != _SPACE) & np.logical_or.reduceat(
        is_letter[codes], starts
    ).repeat(lengths)
    is_target = in_word | np.roll(in_word, 1)
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(
        np.add.reduceat(is_target, starts, dtype=np.int64)
    )
    # Keep each text's leading padding as the context for its first symbols.
    keep_mask = is_target.copy()
    keep_mask[(starts[:, None] + np.arange(order - 1)).ravel()] = True
    ngrams = sliding_windows(symbols[keep_mask], order)
    is_target = is_target[keep_mask][order - 1 :]

    offset = 0
    for start in range(0, len(ngrams), 2 * SYMBOLS_AT_ONCE):
        chunk = slice(start, start + 2 * SYMBOLS_AT_ONCE)
        positions = np.flatnonzero(is_target[chunk])
        encoded = pc.dictionary_encode(
            pa.array(hash_sequences(ngrams[chunk])[positions])
        )
        ngram_ids = encoded.indices.to_numpy()
        distinct_positions = np.zeros(len(encoded.dictionary), np.int64)
        distinct_positions[ngram_ids] = positions
        yield Grams(
            ngrams[chunk][distinct_positions],
            ngram_ids,
            text_ids[offset : offset + len(positions)],
        )
        offset += len(positions)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the count `n` of each `gram` of the given order in `text`, grouped by integer `corpus` id."""

    @releasing_memory
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for corpus in pc.unique(batch["corpus"]):
                corpus_texts = batch["text"].filter(pc.equal(batch["corpus"], corpus))
                for row_slice in slice_by_bytes(corpus_texts, SYMBOLS_AT_ONCE):
                    for distinct, ngram_ids, _ in character_ngrams(
                        corpus_texts[row_slice].to_pylist(), order
                    ):
                        ngrams = pa.array(
                            distinct.view(f"<U{order}").ravel(), pa.string()
                        )
                        columns = {
                            "corpus": pa.repeat(corpus, len(ngrams)),
                            "gram": ngrams,
                            "n": np.bincount(ngram_ids),
                        }
                        yield pa.record_batch(columns)

    partial_counts = texts.select("corpus", "text").mapInArrow(
        count_batches, "corpus INT, gram STRING, n BIGINT"
    )
    return partial_counts.groupBy("corpus", "gram").agg(F.sum("n").alias("n"))


class SortedTable(NamedTuple):
    """A lookup table keyed by 64-bit hash, using binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ChunkedArray, values: pa.ChunkedArray) -> "SortedTable":
        unique_hashes, indices = np.unique(
            hashes.to_numpy().view(np.uint64), return_index=True
        )
        return cls(unique_hashes, values.to_numpy()[indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float | np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class ChainedTables(NamedTuple):
    """A combined view of two lookup tables with disjoint hashes."""

    first: SortedTable
    second: SortedTable

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        return self.first.get(hashes, self.second.get(hashes, default))


@dataclass(frozen=True)
class CharacterModel:
    """The discounted conditional probability of each n-gram (`shares`) and the backoff weight of each context."""

    shares: SortedTable | ChainedTables
    backoffs: SortedTable | ChainedTables
    alphabet_size: int

    def joined_with(self, rest: "CharacterModel") -> "CharacterModel":
        shares = ChainedTables(self.shares, rest.shares)
        backoffs = ChainedTables(self.backoffs, rest.backoffs)
        return CharacterModel(shares, backoffs, self.alphabet_size)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given the preceding symbols."""
        probability = np.full(len(ngrams), 1 / self.alphabet_size)
        for length in range(1, ngrams.shape[1] + 1):
            backoff = self.backoffs.get(hash_sequences(ngrams[:, -length:-1]), 1)
            probability = (
                self.shares.get(hash_sequences(ngrams[:, -length:]), 0)
                + backoff * probability
            )
        return probability


@dataclass(frozen=True)
class StoredModel:
    """A model backed by a materialized `weights` table shared by all corpora.

    Only the `frequent` subset is collected to the driver. Each hash in that subset is collected for every corpus.
    """

    corpus: int
    weights: DataFrame
    frequent: CharacterModel

    @property
    def alphabet_size(self) -> int:
        return self.frequent.alphabet_size


def build_models(
    weights: pa.Table, corpora: Sequence[int], alphabet_size: int
) -> list[CharacterModel]:
    """Build one model per corpus from rows of `corpus`, `is_backoff`, `hash` and `value`."""

    def build_model(corpus_weights: pa.Table) -> CharacterModel:
        tables = (
            corpus_weights.filter(pc.field("is_backoff") == is_backoff)
            for is_backoff in (False, True)
        )
        return CharacterModel(
            *(SortedTable.of(table["hash"], table["value"]) for table in tables),
            alphabet_size,
        )

    return [
        build_model(weights.filter(pc.field("corpus") == corpus)) for corpus in corpora
    ]


def known_hashes(models: Iterable[CharacterModel]) -> SortedTable:
    """Return a lookup table that maps every hash with a weight in any of the models to True."""
    hashes = np.unique(
        np.concatenate(
            [
                table.hashes
                for model in models
                for table in (model.shares, model.backoffs)
            ]
        )
    )
    return SortedTable(hashes, np.ones(len(hashes), bool))


def required_hashes(ngrams: np.ndarray) -> np.ndarray:
    """Return one row per n-gram with all the n-gram and context hashes needed to score it."""
    lengths = range(1, ngrams.shape[1] + 1)
    return np.column_stack(
        [
            hash_sequences(ngrams[:, -length:end])
            for length in lengths
            for end in (None, -1)
        ]
    )


def total_bits(
    models: Sequence[CharacterModel], chunks: Iterable[Grams], n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total surprisal in bits as a (texts, models) matrix, and the symbol count of each text."""
    bits = np.zeros((n_texts, len(models)))
    n_symbols = np.zeros(n_texts, np.int64)
    for distinct, ngram_ids, text_ids in chunks:
        counts = np.diff(
            np.searchsorted(text_ids, np.arange(n_texts + 1, dtype=np.int32))
        )
        in_chunk = counts > 0
        ngram_ids = ngram_ids.astype(np.int64)
        n_symbols += counts
        for column, model in enumerate(models):
            surprisal = (
                np.rint(-np.log2(model.probabilities(distinct)) * _STEPS_PER_BIT)
                / _STEPS_PER_BIT
            )
            bits[in_chunk, column] += np.add.reduceat(
                surprisal.take(ngram_ids), (np.cumsum(counts) - counts)[in_chunk]
            )
    return bits, n_symbols


def cross_entropies(
    models: Sequence[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol as a (texts, models) matrix, and the symbol count of each text."""
    bits, n_symbols = total_bits(models, character_ngrams(texts, order), len(texts))
    return bits / np.maximum(n_symbols, 1)[:, None], n_symbols


def estimate_models(
    counts: DataFrame, order: int, max_entries: int, write_table: Writer
) -> dict[int, CharacterModel] | dict[int, StoredModel]:
    """Estimate one unpruned model per `corpus` from the output of `count_ngrams`.

    Models are collected to the driver if they have at most `max_entries` n-grams in total. Otherwise they stay in a
    table, and at most that many of their most frequent weights are collected.
    """
    entries = write_table(_count_all_orders(counts, order))
    n_singletons = count_if(col("n") == 1)
    n_doubletons = count_if(col("n") == 2)
    # One row per corpus and order.
    order_stats = entries.groupBy("corpus", "length").agg(
        ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias("discount"),
        count("*").alias("n_entries"),
    )
    order_stats = write_table(order_stats)
    sizes = dict(order_stats.groupBy("corpus").sum("n_entries").collect())
    alphabet_size = entries.where("length = 1").select("gram").distinct().count() + 1

    # Each window partition is bounded by the alphabet size.
    by_context = Window.partitionBy("corpus", expr("left(gram, length - 1)"))
    total = F.sum("n").over(by_context)
    discount = col("discount")
    weighted = entries.join(broadcast(order_stats), ["corpus", "length"]).withColumns(
        {
            "share": (col("n") - discount) / total,
            "backoff": discount * count("*").over(by_context) / total,
        }
    )
    hashed = weighted.select(
        "corpus", "occurrences", "share", "backoff", "length", "gram"
    )
    schema = "corpus INT, occurrences BIGINT, share DOUBLE, backoff DOUBLE, gram BIGINT, context BIGINT"
    hashed = write_table(hashed.mapInArrow(_hash_ngram_batches, schema))
    shares = hashed.selectExpr(
        "corpus", "false AS is_backoff", "gram AS hash", "float(share) AS value"
    )
    backoffs = hashed.selectExpr(
        "corpus", "true AS is_backoff", "context AS hash", "float(backoff) AS value"
    )
    weights = shares.unionByName(backoffs.distinct())

    if sum(sizes.values()) <= max_entries:
        return dict(
            zip(sizes, build_models(weights.toArrow(), list(sizes), alphabet_size))
        )
    weights = materialize(weights, "language-weights")
    frequent = build_models(
        _collect_frequent_weights(weights, hashed, max_entries, write_table),
        list(sizes),
        alphabet_size,
    )
    return {
        corpus: StoredModel(corpus, weights, model)
        for corpus, model in zip(sizes, frequent)
    }


def _collect_frequent_weights(
    weights: DataFrame, entries: DataFrame, max_weights: int, write_table: Writer
) -> pa.Table:
    """Collect all weights for the most frequent hashes in the training data, up to `max_weights` rows."""
    hash_counts = entries.select(
        explode(array("gram", "context")).alias("hash"), "occurrences"
    )
    # Log-scale bucketing yields at most about 500 frequency bands.
    bands = hash_counts.groupBy("hash").agg(
        floor(8 * log2(F.sum("occurrences"))).alias("band")
    )
    banded = write_table(weights.join(bands, "hash"))
    bands, sizes = zip(*sorted(banded.groupBy("band").count().collect(), reverse=True))
    top_bands = [
        band for band, total in zip(bands, accumulate(sizes)) if total <= max_weights
    ]
    return banded.where(col("band").isin(top_bands)).toArrow()


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Count n-grams of every order. For lower orders, `n` is the continuation count (distinct preceding symbols)."""
    exploded = counts.withColumn("length", explode(sequence(lit(1), lit(order))))
    extended = exploded.groupBy(
        "corpus", "length", expr("right(gram, length + 1)").alias("longer")
    ).agg(F.sum("n").alias("occurrences"))
    ngrams = extended.groupBy(
        "corpus", "length", expr("right(longer, length)").alias("gram")
    ).agg(F.sum("occurrences").alias("occurrences"), count("*").alias("n_longer"))
    return ngrams.withColumn(
        "n", expr(f"if(length = {order}, occurrences, n_longer)")
    ).drop("n_longer")


def _hash_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in pc.unique(batch["length"]).to_pylist():
            group = batch.filter(pc.field("length") == length)
            codes = np.frombuffer(
                "".join(group["gram"].to_pylist()).encode("utf-32-le"), np.uint32
            ).reshape(-1, length)
            group = group.drop_columns(["length", "gram"])
            for name, symbols in (("gram", codes), ("context", codes[:, :-1])):
                group = group.append_column(
                    name, pa.array(hash_sequences(symbols).view(np.int64))
                )
            yield group
