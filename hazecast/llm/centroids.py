"""Two-level spherical k-means: a bounded number of coarse cells, each split into as many inverted lists as needed.

The cell centroids are small enough to broadcast. The number of list centroids grows with the row count, so they are
fitted on the executors and stored in a table. That table is partitioned into sections of bounded size, and no task
reads more than one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from hazecast.llm.batches import matrix_to_lists, lists_to_matrix
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import Writer

register_pickle_by_value(__name__)

ROWS_PER_CHUNK = 512
SAMPLE_ROWS_PER_CENTROID = 16

_KMEANS_ITERATIONS = 10


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, scaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / l2_norms(vectors)[:, None]).astype(np.float32)


def nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(unit_vectors, math.ceil(len(unit_vectors) / ROWS_PER_CHUNK))
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def fit_spherical_kmeans(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit-norm centroids with k-means, initialized from the first rows of a randomly ordered sample."""
    unit_vectors = normalize_vectors(sample)
    centroids = unit_vectors[:n_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_centroids(unit_vectors, centroids), unit_vectors)
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def split_cells(
    vectors: DataFrame,
    cells: DataFrame,
    lists_per_section: int,
    rows_per_block: int,
    seed: int,
    materialize: Writer,
) -> tuple[DataFrame, DataFrame]:
    """Assign each (`id`, `vector`, `cell`) row a `list`, and return the rows and each fitted list's `centroid`.

    `cells` must be small enough to broadcast. It holds each cell's `n_rows` and `n_lists`, numbered from `first_list`.
    A cell whose lists span several sections distributes its vectors across them at random, so a large cell is fitted
    in many tasks. Vectors are then cogrouped with their centroids in blocks of about `rows_per_block` rows.
    Single-list cells are not shuffled.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample, list_ids = sample.sort_by(
            [("turn", "ascending"), ("list", "ascending")]
        ), np.unique(sample["list"])
        means = fit_spherical_kmeans(lists_to_matrix(sample["vector"]), len(list_ids))
        keys = {name: sample[name][: len(list_ids)] for name in ("section", "cell")}
        return pa.table({**keys, "list": list_ids, "centroid": matrix_to_lists(means)})

    def assign_lists(members: pa.Table, list_centroids: pa.Table) -> pa.Table:
        list_ids = members["list"]
        if len(members) and len(list_centroids):
            list_centroids = list_centroids.sort_by("list")
            unit_vectors = normalize_vectors(lists_to_matrix(members["vector"]))
            list_ids = list_centroids["list"].take(
                nearest_centroids(
                    unit_vectors, lists_to_matrix(list_centroids["centroid"])
                )
            )
        return members.select(["id", "vector", "cell"]).append_column("list", list_ids)

    n_blocks = expr(
        f"ceil(least(1, {lists_per_section} / n_lists) * n_rows / {rows_per_block})"
    )
    cells = broadcast(
        cells.select(
            "cell", "n_rows", "first_list", "n_lists", n_blocks.alias("n_blocks")
        )
    )
    random_list = expr("int(first_list + pmod(xxhash64(id, 'list'), n_lists))")
    initial_assignments = vectors.join(cells, "cell").withColumn("list", random_list)
    multi_list_rows = initial_assignments.where("n_lists > 1").withColumn(
        "section", expr(f"list DIV {lists_per_section}")
    )

    sample_hash = xxhash64("id", lit("sample"), lit(seed))
    sample = multi_list_rows.where(
        pmod(sample_hash, "n_rows") < 2 * SAMPLE_ROWS_PER_CENTROID * col("n_lists")
    )
    sample = sample.withColumn(
        "turn",
        row_number().over(Window.partitionBy("list").orderBy(sample_hash, "vector")),
    )
    sample = sample.where(col("turn") <= SAMPLE_ROWS_PER_CENTROID).groupBy(
        "section", "cell"
    )
    centroids = materialize(
        sample.applyInArrow(
            fit_centroids, "section BIGINT, cell INT, list INT, centroid ARRAY<FLOAT>"
        )
    )

    block = expr("pmod(xxhash64(id, 'block'), n_blocks)")
    members = multi_list_rows.select(
        "section", "cell", block.alias("block"), "id", "vector", "list"
    )
    replicated_centroids = centroids.join(cells, "cell").withColumn(
        "block", explode(expr("sequence(0L, n_blocks - 1)"))
    )
    members, replicated_centroids = (
        side.groupBy("section", "cell", "block")
        for side in (members, replicated_centroids)
    )
    reassigned = materialize(
        members.cogroup(replicated_centroids).applyInArrow(
            assign_lists, "id BIGINT, vector ARRAY<DOUBLE>, cell INT, list INT"
        )
    )
    return initial_assignments.where("n_lists = 1").select(
        *reassigned.columns
    ).unionByName(reassigned), centroids.select("list", "centroid")
