"""Test token ids against the reference tokenizer, and sequence packing with an exact round trip."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from hazecast.llm import queries, tokenizing
from hazecast.llm.packing import Limits, Piece, pack, pack_examples
from hazecast.llm.tokenizing import Vocabulary
from tests.llm.support import documents, read_snapshot_table, generate_text
from tests.support import records, get_snapshot_path

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.1é雾😀€",
    "  ",
    " the",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    vocabulary = Vocabulary.from_file(queries.tokenizer_file())
    assert vocabulary.byte_ranks
    return vocabulary.encoder()


def example(doc_id: int, n_prompt: int, n_loss: int) -> Piece:
    return Piece(doc_id, n_prompt + n_loss, 0, n_prompt, np.arange(n_prompt + n_loss))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert [ids.tolist() for ids in encoder(pa.array(texts)[1:])] == list(
        map(ids_of, texts[1:])
    )


def test_cache_resets_do_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 5000)
    for text in (generate_text(60, i % 7) for i in range(30)):
        assert encoder(pa.array([text]))[0].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (ids,) = Vocabulary.from_file(path).encoder()(pa.array(["Some  Words"]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Some  Words", add_special_tokens=False).ids
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    sizes=st.lists(st.tuples(st.integers(0, 50), st.integers(1, 50)), max_size=40),
    limits=st.builds(
        Limits,
        st.integers(1, 40),
        st.integers(1, 5),
        st.integers(1, 40),
        st.none() | st.integers(0, 4),
    ),
)
def test_every_token_is_packed_once_within_limits(sizes, limits):
    pieces_by_doc = defaultdict(list)
    for sequence in pack(
        (example(doc_id, *size) for doc_id, size in enumerate(sizes)),
        limits,
        pool_size=6,
    ):
        used = np.sum([piece.demand for piece in sequence], axis=0)
        assert (used <= (limits.tokens, limits.segments, limits.loss_tokens)).all()
        for piece in sequence:
            assert piece.ids[0] == piece.start
            pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, (n_prompt, n_loss) in enumerate(sizes):
        assert sorted(
            np.concatenate([piece.ids for piece in pieces_by_doc[doc_id]])
        ) == list(range(n_prompt + n_loss))
        assert sum(piece.n_prompt for piece in pieces_by_doc[doc_id]) == n_prompt
        if (
            limits.max_gap is None
            and n_prompt + n_loss <= limits.tokens
            and n_loss <= limits.loss_tokens
        ):
            assert len(pieces_by_doc[doc_id]) == 1


def reference_dot_product_packing(
    demands: list[tuple], capacity: tuple
) -> list[list[int]]:
    weights = [
        sum(column) / len(demands) / limit
        for column, limit in zip(zip(*demands), capacity)
    ]
    pending, sequences = list(range(len(demands))), []

    def weighted_dot_product(index: int) -> float:
        terms = zip(weights, demands[index], remaining, capacity)
        return sum(
            weight * demand * free / limit**2 for weight, demand, free, limit in terms
        )

    while pending:
        remaining = capacity
        sequences.append([])
        while candidates := [
            i
            for i in pending
            if all(demand <= free for demand, free in zip(demands[i], remaining))
        ]:
            sequences[-1].append(best := max(candidates, key=weighted_dot_product))
            pending.remove(best)
            remaining = [
                free - demand for demand, free in zip(demands[best], remaining)
            ]
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_packing_matches_reference_dot_product_packer(seed):
    examples = [
        example(i, *sizes)
        for i, sizes in enumerate(np.random.default_rng(seed).integers(1, 90, (150, 2)))
    ]
    actual = [
        [piece.doc_id for piece in seq]
        for seq in pack(examples, Limits(401, 6, 173), pool_size=200)
    ]
    assert actual == reference_dot_product_packing(
        [piece.demand for piece in examples], (401, 6, 173)
    )


def test_dot_product_packing_pairs_long_prompts_with_long_responses():
    examples = [example(i, 45, 5) for i in range(10)] + [
        example(i, 5, 45) for i in range(10, 20)
    ]
    sequences = pack(
        examples, Limits(tokens=100, segments=4, loss_tokens=50), pool_size=100
    )
    assert [sorted(piece.n_prompt for piece in sequence) for sequence in sequences] == [
        [5, 45]
    ] * 10


def test_packed_pieces_covers_all_documents_with_low_padding(spark, ids_of):
    expected = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4")
        for row in read_snapshot_table("documents")
    }
    pieces = records(
        queries.packed_pieces(spark, get_snapshot_path("sf0.01")), "doc_id", "start"
    )
    tokens_by_doc = Counter()
    tokens_by_seq = Counter()
    for piece in pieces:
        ids, start = expected[piece["doc_id"]], tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + piece["length"]])
        tokens_by_doc[piece["doc_id"]] += piece["length"]
    assert tokens_by_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == tokens_by_seq[piece["sequence_id"]]
        tokens_by_seq[piece["sequence_id"]] += piece["length"]
    assert max(
        tokens_by_seq.values()
    ) == 1024 and tokens_by_seq.total() > 0.99 * 1024 * len(tokens_by_seq)


def test_handles_edge_case_rows_and_prompts(spark, ids_of):
    rows = [
        (0, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (None, "no id"),
        (3, generate_text(30_000, 0)),
    ]
    docs = documents(spark, [dict(doc_id=doc_id, text=text) for doc_id, text in rows])
    prompt = "Say it: " * 20_000
    docs = docs.withColumn("question", when(col("doc_id") == 2, prompt))
    actual, n_prompt = Counter(), 0
    for sequence in records(
        pack_examples(
            docs, queries.tokenizer_file(), end_id=7, prompt_column="question"
        )
    ):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        n_prompt += len(ids) - sequence["n_loss_tokens"]
        for seg in sequence["segments"]:
            actual.update(
                (seg["doc_id"], seg["start"] + i, ids[seg["offset"] + i])
                for i in range(seg["length"])
            )
    expected = (
        (doc_id, [*ids_of(prompt * (doc_id == 2)), *ids_of(text), 7])
        for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, i, token) for doc_id, ids in expected for i, token in enumerate(ids)
    )
    assert n_prompt == 2 * len(ids_of(prompt))
