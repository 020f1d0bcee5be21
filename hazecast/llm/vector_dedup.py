"""Find near-duplicate embeddings with spherical-cap filters, verified by double-precision cosine similarity.

Identical vectors collapse into one weighted node. Nodes are joined on the filters they pass, giving one bucket per
filter. Pairs are never materialized as rows: each task compares a bounded tile and returns a count and a link per node.

1. Only sign sketches are shuffled at first, and a node is pruned from each bucket that has no similar sketch.
2. Near-duplicates share many buckets and are counted only in the first. Buckets are ordered by size, so nearly all
   nodes in a cluster have the same primary bucket (`home`). In other buckets they are compared only with nodes that
   have a different primary bucket.
3. In an oversized primary bucket, all nodes within half the threshold angle of the centroid are linked, by the triangle
   inequality. This core is counted without pairwise comparison, so even a huge cluster takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.batches import matrix_to_lists, lists_to_matrix, rebatch_by_group
from hazecast.llm.cap_filters import ProductCodes
from hazecast.llm.columns import cast_id, clean_vector
from hazecast.llm.components import connected_components, local_connected_components
from hazecast.llm.joins import lookup_join, repeat_rows, apply_copy_counts
from hazecast.models.shipping import register_pickle_by_value
from hazecast.settings import SEED
from hazecast.sources.workspace import Writer, intermediate_tables, materialize

register_pickle_by_value(__name__)

_SKETCH_BITS = 256
# Expected number of vectors per filter, assuming a uniform distribution.
_BUCKET_LOAD = 256
_DECODED_AT_ONCE = 2048
_FILTERS_AT_ONCE = 2048
_BROADCAST_VALUES = 2_000_000
# The high bits of a filter id hold the vector dimension, so only vectors of the same dimension share a bucket.
_LENGTH_SHIFT = 40

_LINKS = "key STRUCT<high: BIGINT, low: BIGINT>, id BIGINT, weight BIGINT, n_links BIGINT, root BIGINT"


@dataclass(frozen=True)
class Closeness:
    """The minimum cosine similarity for a link.

    `miss` is the approximate false-negative rate for pairs exactly at the threshold. It is lower for closer pairs.
    """

    cosine: float = 0.9
    miss: float = 1e-4
    seed: int = SEED

    def __post_init__(self):
        if not 0 < self.cosine < 1 or not 0 < self.miss < 1:
            raise ValueError(
                "The cosine and the chance of a miss must lie between 0 and 1."
            )

    @cached_property
    def max_distance(self) -> int:
        """The sketch Hamming distance that a pair at the threshold exceeds with probability below `miss / 2`."""
        flip_prob = math.acos(self.cosine) / math.pi
        n_bits = _SKETCH_BITS
        pmf = [
            math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
            for n in range(n_bits + 1)
        ]
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss / 2))

    @property
    def core_cosine(self) -> float:
        """The cosine of half the threshold angle, plus a margin for rounding error."""
        return math.sqrt((1 + self.cosine) / 2) + 1e-9

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Compute SimHash sketches, with one sign bit per random hyperplane (Charikar, 2002)."""
        planes = np.random.default_rng(self.seed + 2).standard_normal(
            (vectors.shape[1], _SKETCH_BITS), np.float32
        )
        return np.packbits(vectors.astype(np.float32) @ planes > 0, axis=1).view(
            np.int64
        )


def find_near_vectors(
    rows: DataFrame,
    threshold: Closeness = Closeness(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 1024,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (smallest reachable id), `kept` and `vector_key` for each input row.

    `n_links` counts the other rows whose cosine similarity meets the threshold, including exact duplicates. Only
    vectors of the same dimension are compared. Vectors that are null, empty or zero, or contain a null or non-finite
    value, have no links. Rows with a null id also have no links, and are kept with a null `component_id`.
    Rows that share an id belong to the same component. Other columns are ignored, empty input gives an empty result,
    and `block_rows` only affects how the work is partitioned.
    """
    vectors = rows.select(
        cast_id(id_column).alias("id"),
        clean_vector(rows, vector_column).alias("vector"),
    )
    bucket_fraction = _BUCKET_LOAD / (rows.count() or 1)
    codes = ProductCodes.design(
        bucket_fraction, threshold.cosine, threshold.miss / 2, threshold.seed
    )
    with intermediate_tables("near-vectors") as write:
        nodes = write(
            _build_nodes(
                vectors.where("id IS NOT NULL AND exists(vector, x -> x != 0)"),
                codes,
                threshold,
            )
        )
        postings = write(_find_candidate_postings(nodes, threshold, block_rows, write))
        members = write(_with_ordered_buckets(nodes, postings, write))
        members = _with_cores(members, threshold, block_rows, write)
        tile_links = _compare_tiles(
            _assign_tiles(members, block_rows, write), threshold.cosine
        )
        links = write(tile_links.unionByName(_count_core_links(members, write)))

        duplicate_links = nodes.where("weight > 1").selectExpr(
            "key", "id", "weight", "weight - 1 AS n_links"
        )
        counts = (
            links.drop("root")
            .unionByName(duplicate_links)
            .groupBy("key", col("id").alias("root"), "weight")
        )
        counts = write(counts.agg(F.sum("n_links").alias("n_links")))
        with_counts = write(
            lookup_join(
                vectors.select("id", _vector_key().alias("key")),
                counts,
                "key",
                "left",
                load="weight",
            )
        )

        edges = (
            links.select("id", "root")
            .union(with_counts.select("id", "root"))
            .where("id != root")
        )
        result = lookup_join(
            with_counts, connected_components(edges.toDF("a", "b"), write), "id", "left"
        ).selectExpr(
            "id AS vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(label, id) AS component_id",
            "coalesce(label = id, true) AS kept",
            "key AS vector_key",
        )
        return materialize(result, "vector-components")


def drop_near_vectors(
    rows: DataFrame,
    threshold: Closeness = Closeness(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Keep the full rows with the smallest id in each component. Duplicates with a non-null id are kept once."""
    components = find_near_vectors(rows, threshold, id_column, vector_column).where(
        "vec_id IS NOT NULL"
    )
    copy_counts = components.groupBy(struct("vec_id", "vector_key").alias("key")).agg(
        count("*").alias("n_rows"), F.max("kept").cast("long").alias("copies")
    )
    row_id = cast_id(id_column)
    key = struct(
        row_id.alias("vec_id"),
        _vector_key(row_id, clean_vector(rows, vector_column)).alias("vector_key"),
    )
    return apply_copy_counts(rows, key, copy_counts)


def _vector_key(row_id: Column | str = "id", vector: Column | str = "vector") -> Column:
    """Hash the vector to a 128-bit join key. Rows with a null id hash differently, so they match no node."""
    return struct(
        *(
            xxhash64(lit(half), isnull(row_id), vector).alias(half)
            for half in ("high", "low")
        )
    )


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide each vector by a power of two, and return the float64 vectors and the exponents.

    This prevents overflow when squaring, without changing cosine similarities.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors.astype(np.float64), -exponents[:, None]), exponents


def _build_nodes(
    vectors: DataFrame, codes: ProductCodes, threshold: Closeness
) -> DataFrame:
    """Return each distinct `vector` with its smallest `id`, its row count as `weight`, and the `filters` it passes."""

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        scaled, exponents = _rescale(lists_to_matrix(chunk["vector"]))
        filter_ids, offsets = codes.filters(scaled)
        with np.errstate(over="ignore"):
            chunk = chunk.append_column(
                "norm", np.ldexp(np.linalg.norm(scaled, axis=1), exponents)
            )
        filters = pa.ListArray.from_arrays(
            offsets, filter_ids | scaled.shape[1] << _LENGTH_SHIFT
        )
        return chunk.append_column(
            "sketch", matrix_to_lists(threshold.sketches(scaled))
        ).append_column("filters", filters)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for group in (
                batch.filter(pc.equal(lengths, length)) for length in pc.unique(lengths)
            ):
                yield from (
                    encode_chunk(group.slice(i, _DECODED_AT_ONCE))
                    for i in range(0, len(group), _DECODED_AT_ONCE)
                )

    distinct = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )
    schema = f"{distinct.schema.toDDL()}, norm DOUBLE, sketch ARRAY<BIGINT>, filters ARRAY<BIGINT>"
    return distinct.mapInArrow(encode_batches, schema).withColumns(
        {"key": _vector_key(), "node": monotonically_increasing_id()}
    )


def _find_candidate_postings(
    nodes: DataFrame, threshold: Closeness, block_rows: int, write: Writer
) -> DataFrame:
    """Return the (`filter`, `node`) postings whose bucket contains a similar sketch or is too large to check."""

    def has_similar_sketch(sketches: np.ndarray) -> np.ndarray:
        distances = np.zeros((len(sketches),) * 2, np.uint16)
        for word in sketches.T.copy():
            distances += np.bitwise_count(word[:, None] ^ word)
        return np.count_nonzero(distances <= threshold.max_distance, axis=1) > 1

    def prune_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buckets in rebatch_by_group(batches, "filter"):
            sketches = lists_to_matrix(batch["sketch"]).view(np.uint64)
            yield batch.drop_columns("sketch").filter(
                np.concatenate(
                    [has_similar_sketch(sketches[bucket]) for bucket in buckets]
                )
            )

    postings = nodes.select(explode("filters").alias("filter"), "node", "sketch")
    oversized_buckets = write(
        postings.groupBy("filter").count().where(col("count") > block_rows)
    )
    postings = lookup_join(postings, oversized_buckets, "filter", "left", load="count")
    regular_postings = (
        postings.where("count IS NULL")
        .drop("count")
        .repartition("filter")
        .sortWithinPartitions("filter")
    )
    oversized_postings = postings.where("count IS NOT NULL").select("filter", "node")
    return regular_postings.mapInArrow(
        prune_postings, "filter BIGINT, node BIGINT"
    ).unionByName(oversized_postings)


def _with_ordered_buckets(
    nodes: DataFrame, postings: DataFrame, write: Writer
) -> DataFrame:
    """Return candidate nodes with their `filters` by descending bucket size, primary bucket (`home`) and its size."""
    with_sizes = lookup_join(
        postings, write(postings.groupBy("filter").count()), "filter", load="count"
    )
    buckets = with_sizes.groupBy("node").agg(
        sort_array(collect_list(struct("count", "filter")), False).alias("own")
    )
    buckets = buckets.selectExpr(
        "node",
        "own.filter AS filters",
        "own[0].filter AS home",
        "own[0].count AS home_size",
    )
    return nodes.drop("sketch", "filters").join(buckets, "node").drop("node")


def _with_cores(
    members: DataFrame, threshold: Closeness, block_rows: int, write: Writer
) -> DataFrame:
    """Add `in_core`. Results are exact for any centre, but the centroid tends to give the largest core."""
    oversized = members.where(col("home_size") > block_rows)
    if not (
        max_dimension := oversized.agg(
            F.max(shiftright("home", _LENGTH_SHIFT))
        ).first()[0]
    ):
        return members.withColumn("in_core", lit(False))

    sums = oversized.select("home", "norm", posexplode("vector")).groupBy("home", "pos")
    sums = sums.agg(expr("sum(col / norm) AS total"), count("*").alias("n_nodes"))
    centroid = expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    centroids = sums.groupBy("home", "n_nodes").agg(centroid)
    centroids = write(
        centroids.withColumn(
            "centre_norm", expr("aggregate(centre, 0D, (norm, x) -> hypot(norm, x))")
        )
    )
    joined = lookup_join(
        members,
        centroids,
        "home",
        "left",
        load="n_nodes",
        room=_BROADCAST_VALUES // max_dimension,
    )
    dot_product = expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x / norm * y), 0D, (total, term) -> total + term)"
    )
    # Smaller norms do not have enough floating-point precision.
    in_core = (col("norm") > 1e-300) & (
        dot_product > threshold.core_cosine * col("centre_norm")
    )
    return write(
        joined.select(*members.columns, coalesce(in_core, lit(False)).alias("in_core"))
    )


def _count_core_links(members: DataFrame, write: Writer) -> DataFrame:
    core_members = members.where("in_core").select("key", "id", "weight", "home")
    cores = write(
        core_members.groupBy("home").agg(
            F.min("id").alias("root"), F.sum("weight").alias("n_rows")
        )
    )
    joined = lookup_join(core_members, cores, "home", load="n_rows")
    return joined.selectExpr(
        "key", "id", "weight", "n_rows - weight AS n_links", "root"
    )


def _assign_tiles(members: DataFrame, block_rows: int, write: Writer) -> DataFrame:
    """Return one row per node and tile (a pair of blocks in a bucket), with the `earlier` buckets that counted it.

    A bucket's last blocks hold its largest group (`party`) of nodes already counted in a shared primary bucket.
    These blocks are compared only with the remaining blocks, not with each other.
    """
    postings = members.select("*", posexplode("filters").alias("rank", "filter"))
    postings = postings.withColumn(
        "earlier", expr("slice(filters, 1, greatest(rank, int(in_core)))")
    )
    postings = postings.withColumn("party", get("earlier", 0))

    group_sizes = postings.groupBy("filter", "party").count()
    largest_group = expr(
        "max(if(party IS NULL, NULL, struct(count, party))) AS largest"
    )
    buckets = group_sizes.groupBy("filter").agg(
        largest_group, F.sum("count").alias("size")
    )
    buckets = buckets.where("size > coalesce(largest.count, 1)")
    buckets = buckets.withColumn(
        "largest", when(col("size") > block_rows, col("largest"))
    ).selectExpr(
        "filter",
        "size",
        "largest.party AS largest",
        f"ceil((size - zeroifnull(largest.count)) / {block_rows}) AS outer_blocks",
        f"ceil(zeroifnull(largest.count) / {block_rows}) AS inner_blocks",
    )
    assigned = postings.select(
        "filter", "party", "key", "id", "weight", "vector", "earlier"
    )
    assigned = lookup_join(assigned, write(buckets), "filter", load="size")

    in_largest = col("party") == col("largest")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block = when(in_largest, n_outer + pmod("key.low", n_inner)).otherwise(
        pmod("key.low", n_outer)
    )
    assigned = assigned.withColumns(
        {
            "block": block,
            "n_tiles": when(in_largest, n_outer).otherwise(n_outer + n_inner),
        }
    )
    tile_key = (
        "filter",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    return repeat_rows(assigned, "n_tiles", "other").select(
        *tile_key, "block", "key", "id", "weight", "vector", "earlier"
    )


def _share_earlier_bucket(
    earlier_buckets: pa.Array, left: slice, right: slice
) -> np.ndarray | bool:
    """Return whether each pair of left and right rows in a tile shares an earlier bucket."""
    row_indices = pc.list_parent_indices(earlier_buckets).to_numpy()
    buckets, bucket_indices = np.unique(
        earlier_buckets.flatten().to_numpy(), return_inverse=True
    )
    shares_bucket = False
    for start in range(0, len(buckets), _FILTERS_AT_ONCE):
        membership = np.zeros(
            (len(earlier_buckets), min(_FILTERS_AT_ONCE, len(buckets) - start)),
            np.float32,
        )
        in_chunk = (bucket_indices >= start) & (
            bucket_indices < start + _FILTERS_AT_ONCE
        )
        membership[row_indices[in_chunk], bucket_indices[in_chunk] - start] = 1
        shares_bucket = shares_bucket | (membership[left] @ membership[right].T > 0)
    return shares_bucket


def _find_new_links(tile: pa.RecordBatch, cosine: float) -> np.ndarray:
    """Return linked row index pairs not counted in an earlier bucket, one per column. Rows must be sorted by block."""
    vectors, _ = _rescale(lists_to_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    blocks = tile["block"].to_numpy()
    split = np.searchsorted(blocks, blocks[-1])
    left = slice(split or len(tile))
    right = slice(split, None)
    is_linked = np.triu(
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= cosine,
        1 - split,
    )
    if is_linked.any():
        is_linked[_share_earlier_bucket(tile["earlier"], left, right)] = False
    return np.stack(is_linked.nonzero()) + [[0], [split]]


def _compare_tiles(seats: DataFrame, cosine: float) -> DataFrame:
    """For each tile row with new links, return its neighbours' total weight (`n_links`) and a connected id (`root`)."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, "filter", "low", "high"):
            weights = batch["weight"].to_numpy()
            roots = batch["id"].to_numpy().copy()
            n_links = np.zeros(len(batch), np.int64)
            for tile in tiles:
                edges = _find_new_links(batch[tile], cosine)
                np.add.at(
                    n_links[tile], edges.ravel(), weights[tile][edges[::-1].ravel()]
                )
                roots[tile] = roots[tile][
                    local_connected_components(edges, tile.stop - tile.start)
                ]
            links = batch.select(["key", "id", "weight"]).append_column(
                "n_links", n_links
            )
            yield links.append_column("root", roots).filter(n_links > 0)

    partitioned = seats.repartition("filter", "low", "high").sortWithinPartitions(
        "filter", "low", "high", "block"
    )
    return partitioned.mapInArrow(compare_batches, _LINKS)
