"""Near-duplicate detection with MinHash LSH buckets, an odd-sketch filter and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents are grouped into tiles of bounded size, and a task compares
a tile's sketches by XOR and popcount. Texts are joined only to rows that have a candidate match, and a tile emits at
most one edge per row. There are two passes:

1. Each document picks two of its buckets and is compared with their smallest ids and with other documents that
   picked them. This costs a few rows per document and connects nearly all of a duplicate cluster, however large.
2. In each bucket that still spans several components, the documents outside the largest one are compared with
   every other member, block by block. No bucket is capped and no edge that could affect the result is skipped.

Templated documents fill large buckets without ever matching. In large buckets, the documents outside the largest
component are therefore prefiltered by counting the shingles unique to each of them. Two documents that both have
too many unique shingles cannot reach the threshold, so their comparison is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    bool_and,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.batches import (
    matrix_to_lists,
    lists_to_matrix,
    releasing_memory,
    slice_by_bytes,
    rebatch_by_group,
)
from hazecast.llm.columns import cast_id, text_key, clean_text
from hazecast.llm.components import connected_components
from hazecast.llm.joins import (
    MAX_TEXT_JOIN_KEYS,
    filter_kept_rows,
    lookup_join,
    repeat_rows,
)
from hazecast.llm.odd_sketch import Similarity, sketch_distances
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import Writer, intermediate_tables, materialize

register_pickle_by_value(__name__)

# A document uses one extra block slot (the `seats` column) per this many shingles, which bounds a tile's memory.
_SHINGLES_PER_SLOT = 4096
# With up to this many blocks outside the largest component, pairwise comparison is cheaper than the shingle prefilter.
_UNFILTERED_BLOCKS = 1

_SKETCHES_SCHEMA = "doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, set_key BINARY, sketch ARRAY<BIGINT>, bands ARRAY<BIGINT>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_seats: int = 256,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (smallest reachable id), `kept`, `text_key`.

    Two documents share an edge if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    the threshold. Texts are never truncated. A null or wordless text has no shingles and no edges. A row with a
    null id has no edges and is kept, with a null `component_id`. Rows that share an id count as one document with
    the edges of all their texts. Other columns are ignored, and empty input gives an empty result. `block_seats`
    is the block size in slots and affects only how the work is partitioned.
    """
    texts = docs.select(
        cast_id(id_column).alias("doc_id"),
        text_key(text_column).alias("text_key"),
        clean_text(text_column).alias("text"),
    )
    with intermediate_tables("near-duplicates") as write_table:
        sketches = write_table(_compute_sketches(texts, similarity))
        distinct_sketches, exact_edges = _deduplicate_shingle_sets(
            sketches.where("doc_id IS NOT NULL AND n_shingles > 0"), write_table
        )
        members = _find_shared_bucket_members(distinct_sketches, write_table)
        chosen_buckets = write_table(_choose_buckets(members))
        verifier = _Verifier.of(
            chosen_buckets.select("doc_id"),
            distinct_sketches,
            texts,
            similarity,
            write_table,
        )

        labels = connected_components(
            verifier.links(_tile_chosen_buckets(chosen_buckets, block_seats)),
            write_table,
        )
        second_pass_edges = verifier.links(
            _tile_multi_label_buckets(
                members, labels, verifier, block_seats, write_table
            )
        )
        edges = (
            labels.selectExpr("id AS a", "label AS b")
            .unionByName(second_pass_edges)
            .unionByName(exact_edges)
        )
        labels = connected_components(
            edges.where("a != b"), write_table
        ).withColumnRenamed("id", "doc_id")

        labelled = lookup_join(
            sketches.select("doc_id", "n_shingles", "text_key"),
            labels,
            "doc_id",
            "left",
        )
        result = labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(label, doc_id) AS component_id",
            "coalesce(label = doc_id, true) AS kept",
            "text_key",
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each cluster, with all its columns. Duplicate rows are kept once."""
    return filter_kept_rows(
        docs,
        find_near_duplicates(docs, similarity, id_column, text_column),
        id_column,
        text_column,
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    @releasing_memory
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            signatures = similarity.min_hashes(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_key": chunk["text_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "sketch": matrix_to_lists(similarity.odd_sketches(signatures)),
                    "bands": matrix_to_lists(similarity.band_keys(signatures)),
                }
            )

    return texts.mapInArrow(sketch_partition, _SKETCHES_SCHEMA)


def _deduplicate_shingle_sets(
    sketches: DataFrame, write_table: Writer
) -> tuple[DataFrame, DataFrame]:
    """Return one representative document per distinct shingle set, and the edges from its duplicates to it."""
    representative = F.min(
        struct("doc_id", "text_key", "n_shingles", "sketch", "bands")
    )
    distinct_sets = sketches.groupBy("set_key").agg(
        representative.alias("first"), count("*").alias("n_rows")
    )
    distinct_sets = write_table(distinct_sets.select("set_key", "n_rows", "first.*"))
    duplicate_sets = distinct_sets.where("n_rows > 1").selectExpr(
        "set_key", "n_rows", "doc_id AS b"
    )
    edges = lookup_join(
        sketches.selectExpr("set_key", "doc_id AS a"),
        duplicate_sets,
        "set_key",
        load="n_rows",
    )
    return distinct_sets.drop("set_key", "n_rows"), edges.select("a", "b")


def _find_shared_bucket_members(sketches: DataFrame, write_table: Writer) -> DataFrame:
    """Return one row per document and shared LSH bucket, with the bucket's smallest id (`leader`) and slot count."""
    n_slots = expr(f"1 + n_shingles DIV {_SHINGLES_PER_SLOT}")
    members = sketches.select(
        "doc_id", n_slots.alias("seats"), posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.sum("seats").alias("bucket_seats"),
        count("*").alias("n_rows"),
    )
    return write_table(
        lookup_join(
            members, write_table(buckets.where("n_rows > 1")), "bucket", load="n_rows"
        ).drop("n_rows")
    )


def _choose_buckets(members: DataFrame) -> DataFrame:
    """Select each document's buckets with the smallest and largest `leader`, excluding those where it is the leader."""

    def first_bucket_by(sort_key: Column) -> Column:
        bucket = struct(sort_key.alias("order"), "bucket", "leader", "bucket_seats")
        return F.min(when(col("leader") != col("doc_id"), bucket))

    bucket_pair = array(
        first_bucket_by(col("leader")), first_bucket_by(bitwise_not("leader"))
    )
    return members.groupBy("doc_id").agg(
        array_distinct(array_compact(bucket_pair)).alias("chosen")
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), n_blocks)


def _tile_chosen_buckets(chosen_buckets: DataFrame, block_seats: int) -> DataFrame:
    members = chosen_buckets.select("doc_id", inline("chosen"))
    tile = xxhash64("bucket", _assign_block(ceil(col("bucket_seats") / block_seats)))
    tile_members = members.select(
        tile.alias("tile"), explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    return tile_members.selectExpr("tile", "0 AS band", "doc_id", "doc_id AS label")


def _find_multi_label_buckets(members: DataFrame, block_seats: int) -> DataFrame:
    """Return buckets with several labels, with the `largest` label and the block counts for it and for the rest."""
    label_sizes = members.groupBy("bucket", "label").agg(F.sum("seats").alias("seats"))
    buckets = label_sizes.groupBy("bucket").agg(
        F.max(struct("seats", "label"))["label"].alias("largest"),
        ceil((F.sum("seats") - F.max("seats")) / block_seats).alias("outer_blocks"),
        ceil(F.max("seats") / block_seats).alias("inner_blocks"),
        F.sum("seats").alias("bucket_seats"),
    )
    return buckets.where("outer_blocks > 0")


def _tile_multi_label_buckets(
    members: DataFrame,
    labels: DataFrame,
    verifier: "_Verifier",
    block_seats: int,
    write_table: Writer,
) -> DataFrame:
    """Assign the members of multi-label buckets to tiles, each of which is a pair of blocks.

    A bucket's last blocks hold its largest label, and its first blocks hold the rest. Members with the same label
    need no comparison: they are either already connected, or mutually dissimilar documents given a null label.
    """
    members = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    members = write_table(
        members.selectExpr(
            "bucket", "band", "doc_id", "seats", "coalesce(label, doc_id) AS label"
        )
    )
    buckets = write_table(_find_multi_label_buckets(members, block_seats))
    in_largest = col("label").eqNullSafe(col("largest"))
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    if not (large_buckets := buckets.where(n_outer > _UNFILTERED_BLOCKS)).isEmpty():
        outer_ids = (
            lookup_join(members, large_buckets, "bucket", load="bucket_seats")
            .where(~in_largest)
            .select("doc_id")
            .distinct()
        )
        dissimilar_ids = verifier.loners(write_table(outer_ids)).withColumn(
            "is_loner", lit(True)
        )
        members = members.join(write_table(dissimilar_ids), "doc_id", "left")
        members = write_table(
            members.withColumn("label", expr("if(is_loner, NULL, label)"))
        )
        buckets = write_table(_find_multi_label_buckets(members, block_seats))

    members = lookup_join(members, buckets, "bucket", load="bucket_seats")
    members = members.withColumn(
        "own",
        when(in_largest, n_outer + _assign_block(n_inner)).otherwise(
            _assign_block(n_outer)
        ),
    )
    members = members.withColumn(
        "n_others", when(in_largest, n_outer).otherwise(n_outer + n_inner)
    )
    tile_members = repeat_rows(members, "n_others", "other").where("other != own")
    tile = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return tile_members.select(tile.alias("tile"), "band", "doc_id", "label")


def _find_candidate_pairs(
    batch: pa.RecordBatch, tiles: list[slice], similarity: Similarity
) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per tile that marks the row pairs with different labels and similar sketches.

    A pair is a candidate only in the first band it shares.
    """
    sketches = lists_to_matrix(batch["sketch"])
    bands = lists_to_matrix(batch["bands"])
    labels = batch["label"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    band_indices = batch["band"].to_numpy()
    for tile in tiles:
        earlier_bands = bands[tile, : band_indices[tile.start]]
        is_new = (labels[tile, None] != labels[tile]) & (
            earlier_bands[:, None] != earlier_bands
        ).all(axis=2)
        yield (
            is_new & (sketch_distances(sketches[tile]) <= similarity.max_distance)
            if is_new.any()
            else is_new
        )


def _verify_candidates(
    shingle_sets: list[np.ndarray], candidates: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Verify candidates by exact Jaccard similarity and return the smallest row index in each row's component.

    Rows that are already connected are not compared.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    roots = np.arange(len(shingle_sets))
    for row, row_shingles in enumerate(shingle_sets):
        other_rows = (
            np.flatnonzero(candidates[row, row:] & (roots[row:] != roots[row])) + row
        )
        if len(other_rows):
            other_shingles = np.concatenate(
                [shingle_sets[other] for other in other_rows]
            )
            other_sizes = sizes[other_rows]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, other_shingles), mode="clip"
                )
                == other_shingles
            )
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(other_sizes) - other_sizes, dtype=np.int64
            )
            matched_roots = roots[
                [
                    row,
                    *other_rows[
                        similarity.reached(
                            n_shared, len(row_shingles) + other_sizes - n_shared
                        )
                    ],
                ]
            ]
            root_mapping = np.arange(len(shingle_sets))
            root_mapping[matched_roots] = matched_roots.min()
            roots = root_mapping[roots]
    return roots


@dataclass(frozen=True)
class _Verifier:
    """Verifies candidate pairs using the sketches and texts of the documents in shared buckets."""

    sketches: DataFrame
    texts: DataFrame
    similarity: Similarity

    @classmethod
    def of(
        cls,
        ids: DataFrame,
        sketches: DataFrame,
        texts: DataFrame,
        similarity: Similarity,
        write_table: Writer,
    ) -> "_Verifier":
        sketches, texts = (
            lookup_join(df, ids, "doc_id", room=MAX_TEXT_JOIN_KEYS)
            for df in (sketches, texts)
        )
        return cls(
            write_table(sketches),
            write_table(texts.dropDuplicates(["doc_id", "text_key"])),
            similarity,
        )

    def loners(self, ids: DataFrame) -> DataFrame:
        """Return the documents in `ids` that have too many unique shingles to match each other.

        A shingle is unique if it occurs in none of the other texts. A document is returned if it would miss the
        threshold against one with an equally large fraction of unique shingles. For two such documents, the smaller
        count of shared shingles bounds the intersection and the unique shingles of both enlarge the union, so they
        cannot match.
        """
        similarity = self.similarity
        group_columns = ("doc_id", "text_key", "n_shingles")

        @releasing_memory
        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in slice_by_bytes(batch["text"])
            ):
                shingle_sets = similarity.shingle_sets(chunk["text"])
                sizes = np.array([len(shingles) for shingles in shingle_sets])
                doc_rows = chunk.select(["doc_id", "text_key"]).append_column(
                    "n_shingles", sizes
                )
                doc_rows = doc_rows.take(np.arange(len(shingle_sets)).repeat(sizes))
                yield doc_rows.append_column(
                    "shingle", np.concatenate(shingle_sets).view(np.int64)
                )

        texts = lookup_join(self.texts, ids, "doc_id", room=MAX_TEXT_JOIN_KEYS)
        doc_shingles = texts.mapInArrow(
            explode_shingles,
            "doc_id BIGINT, text_key BIGINT, n_shingles BIGINT, shingle BIGINT",
        )
        shingle_counts = doc_shingles.groupBy("shingle").agg(
            count("*").alias("n"), *(F.min(name).alias(name) for name in group_columns)
        )
        unique_counts = (
            shingle_counts.where("n = 1")
            .groupBy(*group_columns)
            .agg(count("*").alias("n_own"))
        )
        texts_with_counts = texts.join(unique_counts, ["doc_id", "text_key"], "left")
        may_match = similarity.reached(
            expr("n_shingles - n_own"), expr("n_shingles + n_own")
        )
        doc_flags = texts_with_counts.groupBy("doc_id").agg(
            bool_and(may_match.eqNullSafe(False)).alias("is_loner")
        )
        return doc_flags.where("is_loner").select("doc_id")

    def links(self, tile_members: DataFrame) -> DataFrame:
        """Return edges that span the verified connected components within each `tile`."""
        similarity = self.similarity

        @releasing_memory
        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, tiles in rebatch_by_group(batches, "tile"):
                has_candidate = [
                    pairs.any(axis=1)
                    for pairs in _find_candidate_pairs(batch, tiles, similarity)
                ]
                yield batch.filter(np.concatenate(has_candidate))

        @releasing_memory
        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, tiles in rebatch_by_group(batches, "tile"):
                texts, ids = batch["text"], batch["doc_id"].to_numpy()
                shingle_sets = [
                    shingles
                    for rows in slice_by_bytes(texts)
                    for shingles in similarity.shingle_sets(texts[rows])
                ]
                candidates = zip(tiles, _find_candidate_pairs(batch, tiles, similarity))
                roots = [
                    ids[tile][_verify_candidates(shingle_sets[tile], pairs, similarity)]
                    for tile, pairs in candidates
                ]
                yield pa.record_batch({"a": ids, "b": np.concatenate(roots)})

        def partition_by_tile(df: DataFrame) -> DataFrame:
            return df.repartition("tile").sortWithinPartitions("tile", "doc_id")

        tile_sketches = partition_by_tile(tile_members.join(self.sketches, "doc_id"))
        candidate_docs = tile_sketches.mapInArrow(
            filter_candidates, tile_sketches.schema
        ).join(self.texts, ["doc_id", "text_key"])
        return (
            partition_by_tile(candidate_docs)
            .mapInArrow(verify_tiles, "a BIGINT, b BIGINT")
            .where("a != b")
        )
