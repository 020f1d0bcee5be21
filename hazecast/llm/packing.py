"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Sequences are
filled one at a time, always adding the pending piece whose demand vector best aligns with the remaining capacity. A
sequence with little loss-token capacity thus favours long prompts, and one with few segments left favours long pieces.

Each partition is tokenized and packed locally using a bounded pool of pending pieces, so there is no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.batches import releasing_memory, slice_by_bytes
from hazecast.llm.columns import cast_id, clean_text
from hazecast.llm.tokenizing import Encoder, Vocabulary
from hazecast.models.shipping import broadcast, register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCES_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, n_loss_tokens BIGINT, token_ids BINARY,
    segments ARRAY<STRUCT<
        doc_id: BIGINT, start: BIGINT, length: BIGINT, n_prompt: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>
"""

_TOKENIZE_BATCH_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Limits:
    """Capacity limits for one sequence. If `max_gap` is set, a piece is split to fill any gap of more tokens than that."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_gap: int | None = None

    def __post_init__(self):
        if (
            min(self.tokens, self.segments, self.loss_tokens) < 1
            or (self.max_gap or 0) < 0
        ):
            raise ValueError("Every limit must leave room for a token.")


class Piece(NamedTuple):
    """A contiguous span of one example's token ids. The first `n_prompt` are masked from the loss."""

    doc_id: int | None
    doc_tokens: int
    start: int
    n_prompt: int
    ids: np.ndarray

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.n_prompt

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        n_head_prompt = min(self.n_prompt, length)
        head = Piece(
            self.doc_id, self.doc_tokens, self.start, n_head_prompt, self.ids[:length]
        )
        tail = Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + length,
            self.n_prompt - n_head_prompt,
            self.ids[length:],
        )
        return head, tail


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pool_size: int = 1024,
) -> DataFrame:
    """Tokenize examples and pack them into training sequences.

    Returns one row per sequence, with its unpadded `token_ids` as little-endian 32-bit integers and its `segments`.

    An example consists of its prompt (masked from the loss), its text and `end_id`. It is split only if it exceeds
    a limit or `limits.max_gap` requires it, and each of its tokens ends up in exactly one segment. Null texts and
    prompts are treated as empty, so an example with neither is just `end_id`. Duplicate rows are each packed, and
    document ids, including nulls, are only passed through. Ties go to the earliest piece. Other columns are ignored,
    and empty input gives no sequences. Read the examples from files, so that a retried task sees the same order.
    """
    # The vocabulary is safe to broadcast: it is a few megabytes regardless of corpus size.
    vocabulary = broadcast(examples.sparkSession, Vocabulary.from_file(tokenizer_path))
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack(
            _tokenize_examples(batches, vocabulary.value.encoder(), end_id),
            limits,
            pool_size,
        )
        indexed_sequences = enumerate(
            sequences, start=TaskContext.get().partitionId() << 32
        )
        for chunk in batched(
            indexed_sequences, max(1, _TOKENS_PER_BATCH // max(limits.tokens, 256))
        ):
            yield pa.RecordBatch.from_pylist(
                [_sequence_row(*sequence) for sequence in chunk], schema
            )

    prompt = clean_text(prompt_column) if prompt_column else lit("")
    inputs = examples.select(
        cast_id(id_column).alias("doc_id"),
        prompt.alias("prompt"),
        clean_text(text_column).alias("text"),
    )
    return inputs.mapInArrow(pack_partition, SEQUENCES_SCHEMA)


def _tokenize_examples(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in slice_by_bytes(
                batch["text"], _TOKENIZE_BATCH_BYTES, [batch["prompt"]]
            )
        ):
            encoded = encode(pa.concat_arrays([chunk["prompt"], chunk["text"]]))
            for doc_id, prompt_ids, text_ids in zip(
                chunk["doc_id"].to_pylist(), encoded, encoded[len(chunk) :]
            ):
                token_ids = np.concatenate([prompt_ids, text_ids, end_token])
                yield Piece(doc_id, len(token_ids), 0, len(prompt_ids), token_ids)


def _sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    segments, offset = [], 0
    for piece in pieces:
        segments.append(
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                piece.n_prompt,
                piece.doc_tokens,
                offset,
            )
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "n_loss_tokens": offset - sum(piece.n_prompt for piece in pieces),
        "token_ids": np.concatenate(
            [piece.ids for piece in pieces], dtype="<u4"
        ).tobytes(),
        "segments": segments,
    }


def pack(
    examples: Iterable[Piece], limits: Limits, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack a stream of examples into sequences.

    A pool's last sequence is rarely full, so its pieces are carried over to the next pool.
    """
    pool = []
    for remainder in examples:
        while remainder is not None:
            max_length = min(limits.tokens, remainder.n_prompt + limits.loss_tokens)
            piece, remainder = (
                remainder.cut(max_length)
                if len(remainder.ids) > max_length
                else (remainder, None)
            )
            if len(piece.ids) == limits.tokens:
                yield [piece]
                continue
            pool.append(piece._replace(ids=piece.ids.copy()))
            if len(pool) >= pool_size + limits.segments:
                *sequences, pool = _pack_pool(pool, limits)
                yield from sequences
    if pool:
        yield from _pack_pool(pool, limits)


def _pack_pool(pool: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pool], float).T.copy()
    # Normalize demand and remaining capacity by each limit, and weight each limit by the pool's mean relative demand.
    weights = demands.mean(axis=1) / capacity**3
    tokens, _, loss_tokens = demands
    is_pending = np.ones(len(pool), bool)

    while is_pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1]:
            fits = is_pending & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            best = ((weights * remaining) @ demands * fits).argmax()
            if not fits[best]:
                break
            sequence.append(pool[best])
            is_pending[best] = False
            remaining -= demands[:, best]

        if (
            limits.max_gap is not None
            and remaining[0] > limits.max_gap
            and remaining[1]
        ):
            head_lengths = (
                np.minimum(remaining[0], tokens - loss_tokens + remaining[2])
                * is_pending
            )
            # Of the pieces that fill the most of the gap, split the longest, since it is the hardest to pack whole.
            best = (tokens * (head_lengths == head_lengths.max())).argmax()
            if head_lengths[best] > limits.max_gap:
                head, pool[best] = pool[best].cut(int(head_lengths[best]))
                demands[:, best] = pool[best].demand
                sequence.append(head)
        yield sequence
