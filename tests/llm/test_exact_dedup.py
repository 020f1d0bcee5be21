"""Test exact deduplication (a tree merge of sorted digest runs) against a plain group-by on text."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from hazecast.llm import exact_dedup, queries, queries_sql
from hazecast.llm.exact_dedup import (
    MergeTree,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, count_rows_by
from tests.support import assert_same_rows, run_reference_sql, get_snapshot_path

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    *(
        dict(doc_id=doc_id, text=text)
        for doc_id, text in [
            (1, None),
            (2, ""),
            (3, "a"),
            (3, "a"),
            (4, "A"),
            (5, "a "),
        ]
    ),
    *(
        dict(doc_id=doc_id, text=text)
        for doc_id, text in [(None, "A"), (None, "no id"), (None, "no id")]
    ),
    *(
        dict(doc_id=doc_id, text=text)
        for doc_id, text in [
            (-(2**63), LONG_TEXT),
            (2**63 - 1, LONG_TEXT),
            (6, LONG_TEXT + "."),
        ]
    ),
]


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        queries_sql.EXACT_DUPLICATES_SQL, get_snapshot_path("sf0.01")
    )
    assert_same_rows(
        queries.exact_duplicates(spark, get_snapshot_path("sf0.01")), expected
    )


def test_multi_round_merge_handles_skewed_groups(spark, large_tables):
    texts = ["hot" if i % 3 == 0 else f"text {i % 250}" for i in range(900)]
    result = find_exact_duplicates(
        documents(spark, texts).repartition(12), fan_in=2, entries_per_node=60
    )
    expected = Counter(
        (i, texts.index(text), texts.count(text)) for i, text in enumerate(texts)
    )
    assert count_rows_by(result, "doc_id", "keep_id", "group_size") == expected


def test_merge_tree_routes_digests_consistently_and_balances_load():
    tree = MergeTree.spanning(20, fan_in=3)
    run = np.zeros(2700, exact_dedup._ENTRY_DTYPE)
    run["fingerprint"] = sorted(
        np.random.default_rng(i).bytes(48) for i in range(len(run))
    )

    def route_from_leaf(leaf: int) -> dict[int, bytes]:
        runs_by_node = {leaf: run.tobytes()}
        for level in range(tree.rounds):
            outputs = [
                tree.send(np.frombuffer(part, run.dtype), node, level)
                for node, part in runs_by_node.items()
            ]
            assert all(len(parts) <= tree.radix for parts in outputs)
            runs_by_node = {
                part["node"]: part["run"]
                for parts in outputs
                for part in parts.to_pylist()
            }
        return runs_by_node

    assert route_from_leaf(0) == route_from_leaf(14) == route_from_leaf(26)
    assert all(
        60 < len(part) / run.itemsize < 140 for part in route_from_leaf(0).values()
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(
        documents(spark, ["ab", "ba", "ab", "abc"]), digest=lambda _: lit(bytes(32))
    )
    assert set(count_rows_by(result, "doc_id", "keep_id")) == {
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
    }


def test_edge_cases(spark):
    result = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS), keep="largest")
    assert count_rows_by(result, "doc_id", "keep_id", "group_size", "kept") == Counter(
        [
            *[
                (1, 2, 2, False),
                (2, 2, 2, True),
                (3, 3, 2, True),
                (3, 3, 2, True),
                (4, 4, 2, True),
                (5, 5, 1, True),
            ],
            *[(None, 4, 2, False), (None, None, 2, True), (None, None, 2, True)],
            *[
                (-(2**63), 2**63 - 1, 2, False),
                (2**63 - 1, 2**63 - 1, 2, True),
                (6, 6, 1, True),
            ],
        ]
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_rows_by(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 3, 4, 5, None, -(2**63), 6)
    )
