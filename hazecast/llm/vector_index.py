"""An inverted-file (IVF) index of randomly rotated vectors, stored in column blocks and sharded evenly."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from hazecast.llm.batches import matrix_to_lists, lists_to_matrix
from hazecast.llm.centroids import (
    ROWS_PER_CHUNK,
    SAMPLE_ROWS_PER_CENTROID,
    normalize_vectors,
    l2_norms,
    fit_spherical_kmeans,
    split_cells,
)
from hazecast.llm.columns import cast_id
from hazecast.llm.dimension_scan import Vectors
from hazecast.llm.joins import lookup_join
from hazecast.models.shipping import broadcast, register_pickle_by_value
from hazecast.settings import SEED
from hazecast.sources.workspace import intermediate_tables, materialize

register_pickle_by_value(__name__)

_MIN_SHARDS = 8
_LISTS_SCHEMA = "shard BIGINT, list INT, ids BINARY, originals BINARY, norms BINARY, blocks ARRAY<BINARY>"


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id` and `vector`, dropping null ids and vectors that are null, zero or have null or non-finite values."""
    vectors = df.select(
        cast_id(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


@dataclass(frozen=True)
class Codebook:
    """The unit-norm centroid of each cell and the random rotation matrix."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_width: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, block_width: int, seed: int
    ) -> "Codebook":
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((sample.shape[1],) * 2)
        )
        return cls(fit_spherical_kmeans(sample, n_cells), rotation, block_width)

    def affinities(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_vectors(vectors) @ self.centroids.T

    def encode(self, table: pa.Table) -> Vectors:
        originals = lists_to_matrix(table["vector"])
        norms = l2_norms(originals)
        rotated = (originals / norms[:, None] @ self.rotation).astype(np.float32)
        blocks = np.hsplit(
            rotated, range(self.block_width, rotated.shape[1], self.block_width)
        )
        return Vectors(
            table["id"].to_numpy(),
            originals,
            norms,
            [np.ascontiguousarray(block) for block in blocks],
        )


@dataclass(frozen=True)
class IndexLayout:
    """The layout of the inverted lists: numbered in cell order, with `section_lists` lists per directory section."""

    codebook: Codebook
    cell_sizes: np.ndarray
    section_lists: int

    @property
    def n_lists(self) -> np.ndarray:
        """The number of lists per cell, chosen so that each list holds about sqrt(total rows) vectors."""
        list_counts = np.rint(
            self.cell_sizes / math.sqrt(max(1, self.cell_sizes.sum()))
        )
        return np.maximum(list_counts, self.cell_sizes > 0).astype(np.int64)

    def cells_of(self, list_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.cumsum(self.n_lists), list_ids, side="right")

    def sections_of(self, cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's first section and the number of sections it spans. The cells must be non-empty."""
        list_ends = np.cumsum(self.n_lists)[cell_ids]
        first_sections = (list_ends - self.n_lists[cell_ids]) // self.section_lists
        return (
            first_sections,
            (list_ends - 1) // self.section_lists - first_sections + 1,
        )

    def cell_table(self) -> pa.Table:
        """Return each non-empty cell's centroid, with the start offsets and counts of its rows and lists."""
        sizes, n_lists = self.cell_sizes, self.n_lists
        row_ranges = {"first_row": np.cumsum(sizes) - sizes, "n_rows": sizes}
        list_ranges = {"first_list": np.cumsum(n_lists) - n_lists, "n_lists": n_lists}
        cells = {
            "cell": np.arange(len(sizes), dtype=np.int32),
            "cell_centroid": matrix_to_lists(self.codebook.centroids),
        }
        return pa.table({**cells, **row_ranges, **list_ranges}).take(
            np.flatnonzero(sizes)
        )


@dataclass(frozen=True)
class InvertedFile:
    """An index of vectors of the same dimension, stored in two materialized tables.

    The lists are concatenated and split into equal shards, so small lists share a shard and large lists span several.
    `directory` holds each list's centroid, size and shard range. `lists` holds one row per (shard, list) pair.
    """

    layout: Broadcast[IndexLayout]
    directory: DataFrame
    lists: DataFrame


@dataclass(frozen=True)
class VectorIndex:
    """One inverted file per vector dimension, since inner products require matching dimensions."""

    files: dict[int, InvertedFile]

    @property
    def lists(self) -> DataFrame:
        """The union of all files' inverted lists, with a `dimension` column."""
        tables = (
            file.lists.withColumn("dimension", lit(dimension))
            for dimension, file in self.files.items()
        )
        return reduce(DataFrame.unionByName, tables)


def deserialize_vectors(row: dict) -> Vectors:
    """Deserialize the vectors in one row of `InvertedFile.lists`."""
    ids = np.frombuffer(row["ids"], np.int64)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in row["blocks"]
    ]
    return Vectors(
        ids,
        np.frombuffer(row["originals"]).reshape(len(ids), -1),
        np.frombuffer(row["norms"]),
        blocks,
    )


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_width: int = 16,
    sample_values: int = 2_000_000,
    shard_values: int = 2_000_000,
    seed: int = SEED,
) -> VectorIndex:
    """Index all valid vectors, with a separate inverted file per dimension. Duplicate rows are each indexed.

    The number of lists is about sqrt(row count) at any scale. Clustering has two levels: first into cells, then into
    lists within each cell. Each fit samples at most `sample_values` scalar values, which also bounds the size of the
    centroids that are broadcast or held by one task.
    Each shard holds about `shard_values` scalar values. The index is empty if there are no valid vectors.
    """
    vectors = select_valid_vectors(df, id_column, vector_column)
    files = {}
    for dimension, n_rows in sorted(
        vectors.groupBy(F.size("vector")).count().collect()
    ) or [(1, 0)]:
        group = vectors.where(F.size("vector") == dimension)
        files[dimension] = _build_inverted_file(
            group, dimension, n_rows, block_width, sample_values, shard_values, seed
        )
    return VectorIndex(files)


def _build_inverted_file(
    vectors: DataFrame,
    dimension: int,
    n_rows: int,
    block_width: int,
    sample_values: int,
    shard_values: int,
    seed: int,
) -> InvertedFile:
    spark = vectors.sparkSession
    sample = draw(vectors, max(1, sample_values // dimension), n_rows, seed)
    sample = (
        lists_to_matrix(sample["vector"]) if len(sample) else np.ones((1, dimension))
    )
    max_centroids = max(1, sample_values // dimension // SAMPLE_ROWS_PER_CENTROID)
    n_cells = max(1, min(math.isqrt(n_rows), len(sample) // SAMPLE_ROWS_PER_CENTROID))
    shard_rows = max(1, min(shard_values // dimension, math.ceil(n_rows / _MIN_SHARDS)))
    codebook = broadcast(spark, Codebook.fit(sample, n_cells, block_width, seed))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            nearest_cells = codebook.value.affinities(
                lists_to_matrix(chunk["vector"])
            ).argmax(axis=1)
            yield chunk.append_column("cell", pa.array(nearest_cells, pa.int32()))

    def serialize_list(members: pa.Table) -> pa.Table:
        *arrays, blocks = codebook.value.encode(members.sort_by("id"))
        row = {
            name: [array.tobytes()]
            for name, array in zip(("ids", "originals", "norms"), arrays)
        }
        keys = {name: members[name][:1] for name in ("shard", "list")}
        return pa.table(
            {**keys, **row, "blocks": [[block.tobytes() for block in blocks]]}
        )

    with intermediate_tables("assigned-vectors") as write:
        assigned = write(
            vectors.mapInArrow(
                assign_cells, "id BIGINT, vector ARRAY<DOUBLE>, cell INT"
            )
        )
        cell_sizes = np.zeros(n_cells, np.int64)
        for cell_id, size in assigned.groupBy("cell").count().collect():
            cell_sizes[cell_id] = size
        layout = IndexLayout(codebook.value, cell_sizes, max_centroids)
        cells = spark.createDataFrame(layout.cell_table())
        list_members, centroids = split_cells(
            assigned, cells, layout.section_lists, shard_rows, seed, write
        )
        directory = materialize(
            _build_directory(
                list_members, centroids, cells, layout.section_lists, shard_rows
            ),
            "directory",
        )
        sharded = lookup_join(
            list_members, directory.select("list", "first", "size"), "list", load="size"
        )
        sharded = sharded.withColumn(
            "shard", expr(f"(first + pmod(xxhash64(id), size)) DIV {shard_rows}")
        )
        lists = materialize(
            sharded.groupBy("shard", "list").applyInArrow(
                serialize_list, _LISTS_SCHEMA
            ),
            "vector-index",
        )
    return InvertedFile(broadcast(spark, layout), directory, lists)


def _build_directory(
    list_members: DataFrame,
    centroids: DataFrame,
    cells: DataFrame,
    section_lists: int,
    shard_rows: int,
) -> DataFrame:
    """Return one row per non-empty list. Lists without a centroid fall back to their cell's centroid."""
    sizes = list_members.groupBy("cell", "list").agg(count("*").alias("size"))
    sizes = sizes.withColumn(
        "end", F.sum("size").over(Window.partitionBy("cell").orderBy("list"))
    )
    lists = sizes.join(centroids, "list", "left").join(F.broadcast(cells), "cell")
    return lists.withColumn("first", expr("first_row + end - size")).selectExpr(
        f"list DIV {section_lists} AS section",
        "list",
        "coalesce(centroid, cell_centroid) AS centroid",
        "first",
        "size",
        f"first DIV {shard_rows} AS first_shard",
        f"(first + size - 1) DIV {shard_rows} AS last_shard",
    )


def draw(vectors: DataFrame, sample_size: int, n_rows: int, seed: int) -> pa.Table:
    """Sample at most `sample_size` of the `n_rows` vectors in random order, independently of partitioning."""
    sample_key = pmod(xxhash64("id", lit(seed)), lit(max(n_rows, 1)))
    return (
        vectors.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, "id", "vector")
        .limit(sample_size)
        .toArrow()
    )


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROWS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_CHUNK)
    )
