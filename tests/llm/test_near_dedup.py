"""Test Odd Sketch estimates against theory, and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import near_dedup, queries, queries_sql
from hazecast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from hazecast.llm.odd_sketch import Similarity, sketch_distances
from tests.llm.support import documents, generate_text, count_rows_by, words
from tests.support import assert_same_rows, run_reference_sql, get_snapshot_path


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def brute_force_near_dedup(texts: list[str], threshold_pct: int) -> Counter:
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for tokens in map(words, texts)
    ]
    labels = list(range(len(shingle_sets)))
    for a, b in combinations(range(len(shingle_sets)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_pct * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return Counter(zip(range(len(shingle_sets)), map(len, shingle_sets), labels))


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        queries_sql.NEAR_DUPLICATES_SQL, get_snapshot_path("sf0.01")
    )
    assert_same_rows(
        queries.near_duplicates(spark, get_snapshot_path("sf0.01")), expected
    )


@pytest.mark.parametrize(
    ("n_shared", "tolerance"), [(800, 0.03), (950, 0.016), (1000, 0)]
)
def test_sketch_precision_increases_with_similarity(n_shared, tolerance):
    config, distances = Similarity(), []
    for start in range(0, 150_000, 1500):
        shingle_sets = config.shingle_sets(
            pa.array([numbered_words(start, start + n + 4) for n in (1000, n_shared)])
        )
        signatures = config.min_hashes(shingle_sets)
        assert np.equal(*config.band_keys(signatures)).any()
        distances.append(sketch_distances(config.odd_sketches(signatures))[0, 1])
    estimates = config.estimate(np.array(distances))
    assert (
        estimates.mean() == pytest.approx(n_shared / 1000, abs=0.01)
        and estimates.std() <= tolerance
    )
    assert (
        max(distances) <= config.max_distance
        and config.estimate(config.max_distance) > 0.6
    )


def test_splitting_large_buckets_into_small_tiles_preserves_all_matches(
    spark, large_tables
):
    rng = random.Random(1)
    base_words = generate_text(150, "base").split()

    def make_variant(n_changes: int) -> str:
        changed_positions = set(rng.sample(range(0, 150, 15), n_changes))
        return " ".join(
            f"x{rng.randrange(2)}" if i in changed_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([1, 5, 7, 9])) for _ in range(120)]
    texts += [numbered_words(i, i + 100) for i in range(0, 200, 6)] + [
        generate_text(40, i) for i in range(30)
    ]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts, 85)
    assert 40 < len({label for *_, label in expected}) < 140
    result = find_near_duplicates(
        documents(spark, texts), Similarity(0.85), block_seats=5
    )
    assert count_rows_by(result, "doc_id", "n_shingles", "component_id") == expected


def test_similar_documents_below_threshold_yield_few_candidates_and_preserve_all_matches(
    spark, monkeypatch
):
    texts = [
        f"{numbered_words(0, 170)} {numbered_words(i, i + 30)}"
        for i in range(1000, 61_000, 100)
    ]
    texts += [
        f"{texts[7]} more",
        f"{numbered_words(0, 170)} {numbered_words(1900, 1925)}",
    ]
    candidate_counts = []
    original_links = near_dedup._Verifier.links

    def links_spy(verifier, candidates):
        candidate_counts.append(candidates.count())
        return original_links(verifier, candidates)

    monkeypatch.setattr(near_dedup._Verifier, "links", links_spy)
    config = Similarity(0.85)
    expected = brute_force_near_dedup(texts, 85)
    result = find_near_duplicates(documents(spark, texts), config, block_seats=16)
    assert count_rows_by(result, "doc_id", "n_shingles", "component_id") == expected
    assert (
        len({label for *_, label in expected}) == 600
        and candidate_counts[1] < len(texts) * config.banding[0]
    )


def test_edge_cases_and_threshold_boundary(spark):
    cases = [
        (0, None, 0, 0),
        (1, "", 0, 1),
        (2, " \t\n", 0, 2),
        (3, "Two  WORDS", 1, 3),
        (4, "\x0btwo\r\nwords ", 1, 3),
        (4, "\x0btwo\r\nwords ", 1, 3),
        (5, "two\xa0words", 1, 5),
        (6, "été", 1, 6),
        (7, "ÉTÉ", 1, 7),
        (None, "two words", 1, None),
        (8, numbered_words(0, 104), 100, 8),
        (9, numbered_words(0, 84), 80, 8),
        (10, numbered_words(21, 104), 79, 10),
        (11, numbered_words(1000, 201_004), 200_000, 11),
        (12, numbered_words(11_000, 211_004), 200_000, 11),
        (13, "a a a a a a a a", 1, 13),
    ]
    result = find_near_duplicates(
        documents(spark, [dict(doc_id=doc_id, text=text) for doc_id, text, *_ in cases])
    )
    expected = Counter(
        (doc_id, n_shingles, label, doc_id == label)
        for doc_id, _, n_shingles, label in cases
    )
    assert (
        count_rows_by(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 1)
    docs = documents(
        spark,
        [
            text,
            dict(doc_id=0, text=text),
            f"{text} and more",
            generate_text(200, 2),
            None,
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and count_rows_by(
        deduplicated, "doc_id"
    ) == {(0,): 1, (3,): 1, (4,): 1}
