"""Test spherical cap filters against exhaustive enumeration, and deduplication against all-pairs comparison."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries, vector_dedup
from hazecast.llm.cap_filters import ProductCodes, cap_height, list_decode
from hazecast.llm.vector_dedup import Closeness, drop_near_vectors, find_near_vectors
from tests.llm.support import (
    read_snapshot_table,
    count_rows_by,
    with_conflicting_columns,
)
from tests.support import get_snapshot_path

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input vector, return a random unit vector with exactly the given cosine similarity to it."""
    vectors, orthogonal = unit(vectors), rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(orthogonal)


def brute_force_vector_dedup(
    ids, vectors: np.ndarray, threshold: float = 0.9
) -> Counter:
    adjacency = unit(vectors) @ unit(vectors).T >= threshold
    labels = np.array(ids)
    while (
        (propagated := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = propagated
    return Counter(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            labels.tolist(),
            (labels == ids).tolist(),
        )
    )


@pytest.mark.parametrize(("n_subcodes", "n_words"), [(1, 40), (2, 25), (3, 9)])
def test_list_decode_returns_exactly_the_directions_above_cap_height(
    n_subcodes, n_words
):
    codes = ProductCodes(1, n_subcodes, n_words, height=0.23, seed=0)
    points = codes.project(np.random.default_rng(0).normal(size=(300, 20)), 0)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*codes.subcodes(0))]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    expected = np.argwhere(points @ directions.T >= codes.height).tolist()
    assert len(expected) > 300
    assert (
        np.transpose(list_decode(points, codes.subcodes(0), codes.height)).tolist()
        == expected
    )


def test_cap_covers_requested_fraction_of_sphere():
    heights = unit(np.random.default_rng(0).normal(size=(100_000, 64)))[:, 0]
    assert (heights > cap_height(0.01, 64)).mean() == pytest.approx(0.01, rel=0.1)


@pytest.mark.parametrize(("share", "dimension"), [(1e-2, 3), (1e-3, 768), (1e-6, 64)])
def test_miss_rate_at_threshold_is_bounded_across_cap_sizes(share, dimension):
    codes = ProductCodes.design(share, cosine=0.9, miss=0.02, seed=1)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, dimension))
    decoded = map(codes.filters, (vectors, rotate_to_cosine(vectors, 0.9, rng)))
    left_filters, right_filters = (
        np.split(filter_ids, offsets[1:-1]) for filter_ids, offsets in decoded
    )
    assert (
        np.mean(
            [
                set(left).isdisjoint(right)
                for left, right in zip(left_filters, right_filters)
            ]
        )
        < 0.03
    )


def test_near_vectors_query_matches_brute_force(spark):
    ids, vectors = zip(
        *(
            (row["vec_id"], row["embedding"])
            for row in read_snapshot_table("embeddings")
        )
    )
    result_df = queries.near_vectors(spark, get_snapshot_path("sf0.01"))
    assert count_rows_by(result_df, *RESULT_COLUMNS) == brute_force_vector_dedup(
        ids, np.array(vectors)
    )


@pytest.mark.parametrize("block_rows", [1024, 40])
def test_dense_sparse_and_chained_clusters_match_brute_force(
    spark, large_tables, block_rows
):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(400, 24))
    chain = [rng.normal(size=24)]
    for _ in range(40):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    clusters = [
        rotate_to_cosine(np.tile(base[i], (250, 1)), cosine, rng)
        for i, cosine in enumerate((0.995, 0.975, 0.945))
    ]
    borderline = [
        rotate_to_cosine(base[10:110], 0.900001, rng),
        rotate_to_cosine(base[110:210], 0.899999, rng),
    ]
    vectors = np.vstack(
        [
            base,
            chain,
            *clusters,
            *borderline,
            clusters[2][:5].repeat(30, axis=0),
            7 * base[300:320],
        ]
    )
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    result_df = find_near_vectors(
        embeddings(spark, vectors, ids), Closeness(miss=1e-7), block_rows=block_rows
    )
    assert count_rows_by(result_df, *RESULT_COLUMNS) == brute_force_vector_dedup(
        ids, vectors
    )


def test_large_near_duplicate_cluster_is_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    assignment_counts = []
    compare_tiles = vector_dedup._compare_tiles
    vectors = np.vstack(
        [rotate_to_cosine(np.ones((6000, 64)), 0.99, rng), rng.normal(size=(300, 64))]
    )

    def compare_tiles_spy(assignments_df, cosine):
        assignment_counts.append(assignments_df.count())
        return compare_tiles(assignments_df, cosine)

    monkeypatch.setattr(vector_dedup, "_compare_tiles", compare_tiles_spy)
    result_df = find_near_vectors(embeddings(spark, vectors), block_rows=20)
    assert count_rows_by(result_df, "n_links", "kept") == {
        (5999, True): 1,
        (5999, False): 5999,
        (0, True): 300,
    }
    assert assignment_counts[0] < 6000 * (6000 / 20) / 5


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [3, 4]),
            (10, [3, 4]),
            (11, [3e300, 4e300]),
            (12, [3e-310, 4e-310]),
            (13, [-3, -4]),
            (None, [3, 4]),
        ],
        *[(20, [3, 4, 0]), (21, [3, 4, -0.0]), (21, [5]), (22, [6])],
    ]
    df = embeddings(
        spark, [vector for _, vector in rows], [vec_id for vec_id, _ in rows]
    )
    assert count_rows_by(find_near_vectors(df), *RESULT_COLUMNS) == {
        **{(i, 0, i, True): 1 for i in [*range(len(invalid_vectors)), 13, None]},
        **{(10, 3, 10, True): 2, (11, 3, 10, False): 1, (12, 3, 10, False): 1},
        **{(20, 1, 20, True): 1, (21, 1, 20, False): 2, (22, 1, 20, False): 1},
    }
    deduped_df = drop_near_vectors(df)
    assert deduped_df.columns == df.columns
    assert count_rows_by(deduped_df, "vec_id") == {
        (i,): 1 for i in [*range(len(invalid_vectors)), 10, 13, 20, None]
    }
