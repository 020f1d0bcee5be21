"""Test nearest-neighbour search with adaptive dimension scanning against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hazecast.llm import queries
from hazecast.llm.batches import matrix_to_lists
from hazecast.llm.dimension_scan import prune_candidates
from hazecast.llm.neighbours import search
from hazecast.llm.probing import tune_probes_for_recall
from hazecast.llm.vector_index import Codebook, build_index, select_valid_vectors
from tests.llm.support import read_snapshot_table, with_conflicting_columns
from tests.support import records, get_snapshot_path, values


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id LONG, embedding ARRAY<DOUBLE>")
    )


def compute_recall(neighbours: list[dict], vectors: np.ndarray, k: int) -> float:
    scores = np.array(
        [np.cumsum(vectors * vector, axis=1)[:, -1] for vector in vectors[::20]]
    )
    assert [(row["query_id"], row["rank"]) for row in neighbours] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 20)
        for rank in range(1, k + 1)
    ]
    assert all(
        row["score"] == scores[row["query_id"] // 20, row["vec_id"]]
        for row in neighbours
    )
    assert neighbours == sorted(
        neighbours, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    scores[np.arange(len(scores)), np.arange(len(scores)) * 20] = -np.inf
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.mean(
        [row["vec_id"] in ground_truth[row["query_id"] // 20] for row in neighbours]
    )


def test_query_recall_is_at_least_90_percent(spark):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_snapshot_table("embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    result = records(
        queries.nearest_neighbours(spark, get_snapshot_path("sf0.01")),
        "query_id",
        "rank",
    )
    assert compute_recall(result, vectors, 20) >= 0.9


def test_handles_skewed_clusters_with_unequal_norms(spark, large_tables):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(25, 40))[rng.integers(25, size=3000)] + 0.4 * rng.normal(
        size=(3000, 40)
    )
    vectors *= rng.lognormal(sigma=0.4, size=(3000, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, shard_values=40 * 150)
    shard_sizes = values(
        index.lists.selectExpr("shard", "length(ids) / 8 AS n")
        .groupBy("shard")
        .sum("n"),
        "sum(n)",
    )
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 250
    assert (
        compute_recall(
            records(search(index, df.where("vec_id % 20 = 0"), 10), "query_id", "rank"),
            vectors,
            10,
        )
        >= 0.9
    )


def test_inverted_list_count_scales_with_rows_when_sample_limits_centroids(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 24))[
        rng.integers(100, size=6400)
    ] + 0.2 * rng.normal(size=(6400, 24))
    df = embeddings(spark, enumerate(vectors.tolist()))
    for n_rows in (400, 6400):
        index = build_index(df.where(f"vec_id < {n_rows}"), sample_values=24 * 6 * 16)
        directory = index.files[24].directory
        assert len(index.files[24].layout.value.codebook.centroids) == 6
        assert directory.count() == pytest.approx(math.sqrt(n_rows), rel=0.15)
        assert sum(values(directory, "size")) == n_rows
        assert max(values(directory.groupBy("section").count(), "count")) <= 6

    query_df = df.where("vec_id % 20 = 0")
    assert (
        tune_probes_for_recall(
            index.files[24],
            select_valid_vectors(query_df, "vec_id", "embedding"),
            10,
            0.97,
        ).lists
        <= 16
    )
    assert (
        compute_recall(
            records(search(index, query_df, 10), "query_id", "rank"), vectors, 10
        )
        >= 0.9
    )


def test_probing_all_lists_of_oversized_cell_matches_brute_force(spark, large_tables):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_values=8 * 3 * 16, shard_values=8 * 40)
    result = search(index, df.where("vec_id % 20 = 0"), 5, probes=99)
    assert compute_recall(records(result, "query_id", "rank"), vectors, 5) == 1


def test_single_probe_returns_k_results_when_duplicate_ids_leave_cells_unsampled(spark):
    vectors = np.random.default_rng(3).normal(size=(2500, 4))
    df = embeddings(
        spark, [(i % 3, vector) for i, vector in enumerate(vectors.tolist())]
    )
    index = build_index(df, sample_values=4 * 2 * 16)
    assert sum(values(index.files[4].directory, "size")) == 2500
    assert (
        search(
            index, embeddings(spark, [(7, [1.0, 0.0, 0.0, 0.0])]), 2400, probes=1
        ).count()
        == 2400
    )


def test_prunes_distant_candidates_before_reading_later_blocks():
    class ReadCountingArray(np.ndarray):
        rows_read = 0

        def take(self, indices, axis):
            ReadCountingArray.rows_read += len(indices)
            return np.asarray(self)[indices]

    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1000, 128))
    vectors[:50] = vectors[0] + 0.3 * rng.normal(size=(50, 128))
    encoded = Codebook.fit(vectors, 1, 32, 0).encode(
        pa.table({"id": np.arange(1000), "vector": matrix_to_lists(vectors)})
    )
    instrumented = encoded._replace(
        blocks=[
            encoded.blocks[0],
            *(block.view(ReadCountingArray) for block in encoded.blocks[1:]),
        ]
    )
    score_threshold = np.sort(vectors @ vectors[0])[-50:-49]
    assert prune_candidates(encoded.take(slice(1)), instrumented, score_threshold, 2.1)[
        1
    ].tolist() == list(range(50))
    assert ReadCountingArray.rows_read < 0.1 * 3 * 1000


def test_search_matches_only_vectors_of_same_dimension(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, -1.0])]
    rows_3d = [(3, [1.0, 2.0, 3.0]), (4, [1.0, 0.0, 1.0])]
    df = embeddings(spark, [*rows_2d, *rows_3d])
    result = records(
        search(build_index(df), df, 1).select("query_id", "vec_id", "score"), "query_id"
    )
    assert [tuple(row.values()) for row in result] == [
        (0, 2, 3),
        (1, 2, 5),
        (2, 1, 5),
        (3, 4, 4),
        (4, 3, 4),
    ]


def test_edge_cases(spark):
    unusable_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, -1.0]),
        (3, [-1e30, 0.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(unusable_vectors, start=10), (None, [9.0, 9.0])]
    )
    result = records(
        search(build_index(df), df.where("vec_id = 0 OR vec_id >= 10"), 20),
        "query_id",
        "rank",
    )
    assert [tuple(row.values()) for row in result] == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 4, 0),
        (0, 4, 4, 0),
        (0, 5, 3, pytest.approx(-1e30)),
    ]
