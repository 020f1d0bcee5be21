"""End-to-end tests for every CLI command. All texts, chat turns, addresses and the secret are synthetic."""

from collections import Counter
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazecast.llm.cli import main
from hazecast.llm.queries import SECRET_SETTING, tokenizer_file
from tests.llm.support import generate_text

DOCS = [
    dict(doc_id=i, text=generate_text(100, i), lang="aa", source="ab"[i % 2])
    for i in range(40)
]


@pytest.fixture
def saved(tmp_path):
    paths = (str(tmp_path / f"table-{i}") for i in count())

    def write_parquet(rows: list[dict]) -> str:
        pq.write_table(pa.Table.from_pylist(rows), path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def run(spark, saved):
    def run_command(command: str, rows: list[dict], *options: str) -> list[dict]:
        main([command, path := saved(rows), f"{path}-out", *options], spark)
        result = pq.read_table(f"{path}-out")
        return result.sort_by(result.column_names[0]).to_pylist()

    return run_command


def test_dedup_commands_remove_duplicates_and_preserve_other_rows(run):
    near_duplicate = DOCS[1] | dict(doc_id=41, text=f"{DOCS[1]['text']} tako")
    deduplicated = run(
        "drop-copies", [*DOCS, DOCS[0] | dict(doc_id=40), near_duplicate]
    )
    assert (
        deduplicated == [*DOCS, near_duplicate]
        and run("drop-near-copies", deduplicated) == DOCS
    )


def test_keep_languages_trains_on_examples_table(run, saved):
    examples = [
        dict(text=generate_text(100, f"example {i}"), lang="aa") for i in range(90)
    ]
    unknown_lang_doc = DOCS[0] | dict(
        doc_id=40, text=generate_text(100, 0, "oq ith wex ulm fa ju")
    )
    assert (
        run("keep-languages", [*DOCS, unknown_lang_doc], "--examples", saved(examples))
        == DOCS
    )


def test_keep_best_drops_low_quality_documents_including_unlabelled_ones(run, saved):
    spam_docs = [
        DOCS[0] | dict(doc_id=40 + i, text="BUY $$$ " * (20 + i)) for i in range(10)
    ]
    preferences_path = saved([dict(winner=i, loser=40 + i % 5) for i in range(20)])
    assert (
        run(
            "keep-best",
            [*DOCS, *spam_docs],
            "--preferences",
            preferences_path,
            "--drop-share",
            "0.2",
        )
        == DOCS
    )


def test_pseudonymize_requires_secret_and_is_reversible(spark, run):
    docs = [
        DOCS[0] | dict(text="From 192.0.2.17 on 31/12/1984"),
        DOCS[1] | dict(text=None),
    ]
    with pytest.raises(SystemExit, match=SECRET_SETTING):
        run("pseudonymize", docs)
    spark.conf.set(SECRET_SETTING, "a test secret")
    try:
        pseudonymized = run("pseudonymize", docs)
        assert (
            "192.0.2.17" not in pseudonymized[0]["text"]
            and run("pseudonymize", pseudonymized, "--restore") == docs
        )
    finally:
        spark.conf.unset(SECRET_SETTING)


def test_pack_includes_every_document_from_mix(run):
    mixed = run("mix", DOCS, "--weights", "a=3", "b=1")
    assert Counter(row["source"] for row in mixed) == {"a": 30, "b": 10}
    sequences = run(
        "pack",
        mixed,
        "--tokenizer",
        tokenizer_file(),
        "--end-id",
        "0",
        "--segments",
        "2",
    )
    assert max(len(row["segments"]) for row in sequences) == 2
    assert sorted(
        segment["doc_id"] for row in sequences for segment in row["segments"]
    ) == [row["doc_id"] for row in mixed]


def test_converts_pages_and_chats_to_text(run):
    (page,) = run(
        "extract-text",
        [dict(page_id=7, url="http://a.example/", html="<nav>Home</nav><p>Some text")],
    )
    (chat,) = run(
        "format-chats",
        [dict(conv_id=conv_id, turn=0, role="user", text="Hi") for conv_id in (1, 2)],
    )
    assert (page["doc_id"], page["text"], chat["text"]) == (
        7,
        "Some text",
        "<|im_start|>user\nHi<|im_end|>\n",
    )


def test_find_neighbours_reads_queries_from_separate_table(run, saved):
    vectors = [dict(vec_id=i, embedding=[float(i), 1.0]) for i in range(6)]
    result = run(
        "find-neighbours",
        vectors,
        "--queries",
        saved([dict(vec_id=9, embedding=[1.0, 0.0])]),
        "-k",
        "2",
    )
    assert sorted((row["rank"], row["vec_id"]) for row in result) == [(1, 5), (2, 4)]


def test_collapse_loops_removes_repetition_from_text_column(run):
    assert run(
        "collapse-loops", [DOCS[0], DOCS[1] | dict(text="so " * 6)], "--min-words", "6"
    ) == [
        DOCS[0],
        DOCS[1] | dict(text="so "),
    ]


def test_embeddings_are_deduplicated_and_whitened(run):
    vectors = [
        dict(vec_id=i, embedding=vector)
        for i, vector in enumerate([[3.0, 0.0], [5.0, 0.1], [-1.0, 0.0]])
    ]
    deduplicated = run("drop-near-embeddings", vectors)
    assert deduplicated == vectors[::2]
    whitened = run("whiten-embeddings", deduplicated, "--components", "1")
    assert [row["embedding"] for row in whitened] == [
        pytest.approx([1]),
        pytest.approx([-1]),
    ]


def test_fails_if_output_path_exists(spark, saved):
    with pytest.raises(SystemExit, match="exists already"):
        main(["drop-copies", saved(DOCS), saved(DOCS)], spark)
