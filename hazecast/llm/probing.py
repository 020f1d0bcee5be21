"""Select the inverted file (IVF) lists that each query probes, and tune the probe counts for a target recall.

Each query is compared with the broadcast centroids to find its nearest cells. It is then routed to the directory
sections that contain those cells, where the lists are ranked.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from hazecast.llm.batches import lists_to_matrix
from hazecast.llm.centroids import ROWS_PER_CHUNK, normalize_vectors
from hazecast.llm.joins import lookup_join
from hazecast.llm.vector_index import (
    InvertedFile,
    draw,
    chunk_batches,
    deserialize_vectors,
)
from hazecast.models.shipping import register_pickle_by_value
from hazecast.operators.crowding import shuffle_partitions
from hazecast.settings import SEED
from hazecast.sources.workspace import Writer, intermediate_tables

register_pickle_by_value(__name__)

_RANKED_LISTS_SCHEMA = "query BIGINT, affinity FLOAT, list INT, size BIGINT, first_shard BIGINT, last_shard BIGINT"


class ProbeCounts(NamedTuple):
    """The number of cells to look up and the number of lists to scan for each query."""

    cells: int
    lists: int


def top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def cogroup_query_blocks(
    routes: DataFrame,
    queries: DataFrame,
    index_rows: DataFrame,
    key: str,
    queries_per_block: int,
    process_block: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    write_table: Writer,
) -> DataFrame:
    """Cogroup the routed queries with `index_rows` by `key` and apply `process_block` to each block of queries.

    Hot keys are salted to spread them over multiple tasks.
    """
    block_counts = write_table(
        routes.groupBy(key).agg(ceil(count("*") / queries_per_block).alias("n_blocks"))
    )
    routed_queries = lookup_join(routes, block_counts, key, load="n_blocks").join(
        queries, "query"
    )
    routed_queries = routed_queries.withColumn(
        "block", pmod(xxhash64("query"), "n_blocks")
    )
    blocks = block_counts.select(
        key, explode(expr("sequence(0L, n_blocks - 1)")).alias("block")
    )
    # This stage is CPU-bound with little data, so fix the partition count rather than let AQE coalesce by size.
    routed_queries, index_rows = (
        df.repartition(shuffle_partitions(queries.sparkSession), key, "block").groupBy(
            key, "block"
        )
        for df in (routed_queries, index_rows.join(blocks, key))
    )
    return routed_queries.cogroup(index_rows).applyInArrow(process_block, schema)


def select_probe_lists(
    index: InvertedFile,
    queries: DataFrame,
    probes: ProbeCounts,
    k: int,
    write_table: Writer,
) -> DataFrame:
    """Return the nearest lists for each `query`, with their 1-based rank in `turn`.

    Selects `probes.lists` lists, plus as many more as needed to cover more than `k` vectors.
    """
    layout = index.layout

    def route_to_sections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            affinities = layout.value.codebook.affinities(
                lists_to_matrix(chunk["vector"])
            )
            rows, cells = _select_nearest(
                affinities, layout.value.cell_sizes, probes.cells, k
            )
            first_sections, spans = layout.value.sections_of(cells)
            sections = (first_sections - np.cumsum(spans) + spans).repeat(
                spans
            ) + np.arange(spans.sum())
            n_sections = sections.max(initial=0) + 1
            rows, sections = np.divmod(
                np.unique(rows.repeat(spans) * n_sections + sections), n_sections
            )
            yield pa.record_batch(
                {"query": chunk["query"].take(rows), "section": sections}
            )

    def rank_section(query_block: pa.Table, lists: pa.Table) -> pa.Table:
        lists, unit_vectors = lists.sort_by("list"), normalize_vectors(
            lists_to_matrix(query_block["vector"])
        )
        centroids = (
            lists_to_matrix(lists["centroid"]) if len(lists) else unit_vectors[:0]
        )
        affinities = unit_vectors @ centroids.T
        rows, columns = _select_nearest(
            affinities, lists["size"].to_numpy(), probes.lists, k
        )
        list_metadata = {
            name: lists[name].take(columns)
            for name in ("list", "size", "first_shard", "last_shard")
        }
        return pa.table(
            {
                "query": query_block["query"].take(rows),
                "affinity": affinities[rows, columns],
                **list_metadata,
            }
        )

    routes = write_table(
        queries.mapInArrow(route_to_sections, "query BIGINT, section BIGINT")
    )
    ranked = cogroup_query_blocks(
        routes,
        queries,
        index.directory,
        "section",
        ROWS_PER_CHUNK,
        rank_section,
        _RANKED_LISTS_SCHEMA,
        write_table,
    )
    by_affinity = Window.partitionBy("query").orderBy(desc("affinity"), "list")
    window_columns = {
        "turn": row_number().over(by_affinity),
        "n_before": F.sum("size").over(by_affinity) - col("size"),
    }
    return ranked.withColumns(window_columns).where(
        f"turn <= {probes.lists} OR n_before <= {k}"
    )


def _select_nearest(
    affinities: np.ndarray, sizes: np.ndarray, n_probes: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top `n_probes` columns.

    More columns are added until their total size exceeds `k`. Columns of size 0 are omitted.
    """
    order = np.argsort(-affinities, axis=1, kind="stable")
    sizes = sizes[order]
    is_selected = (np.arange(order.shape[1]) < n_probes) | (
        np.cumsum(sizes, axis=1) - sizes <= k
    )
    rows, ranks = np.nonzero(is_selected & (sizes > 0))
    return rows, order[rows, ranks]


def tune_probes_for_recall(
    index: InvertedFile,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> ProbeCounts:
    """Return the smallest probe counts that reach `recall` on `sample_size` queries, against brute-force ground truth.

    Cell selection may account for half of the allowed misses.
    """
    layout = index.layout.value
    sample = draw(queries, sample_size, queries.count(), SEED)
    if not len(sample) or not len(
        ground_truth := _find_exact_neighbours(index, sample, k)
    ):
        return ProbeCounts(1, 1)
    cell_ranks = (
        np.argsort(
            -layout.codebook.affinities(lists_to_matrix(sample["vector"])),
            kind="stable",
        ).argsort()
        + 1
    )
    cell_ranks = cell_ranks[
        ground_truth["query"].to_numpy(),
        layout.cells_of(ground_truth["list"].to_numpy()),
    ]
    max_probes = ProbeCounts(
        int(np.quantile(cell_ranks, (1 + recall) / 2, method="higher")),
        int(layout.n_lists.sum()),
    )

    spark = queries.sparkSession
    sample_queries = spark.createDataFrame(
        pa.table({"query": np.arange(len(sample)), "vector": sample["vector"]})
    )
    with intermediate_tables("probe-trials") as write_table:
        ranked = select_probe_lists(index, sample_queries, max_probes, k, write_table)
        list_ranks = (
            ranked.join(
                broadcast(spark.createDataFrame(ground_truth)), ["query", "list"]
            )
            .select("turn")
            .toArrow()
        )
    list_ranks = np.sort(list_ranks["turn"].to_numpy())
    return max_probes._replace(
        lists=int(list_ranks[: int(recall * len(ground_truth)) + 1].max(initial=1))
    )


def _find_exact_neighbours(index: InvertedFile, queries: pa.Table, k: int) -> pa.Table:
    """Return the `list` of each query's exact `k` nearest neighbours. `query` is the row number in `queries`."""
    ids = queries["id"].to_numpy()
    vectors = lists_to_matrix(queries["vector"])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_scores = np.full((len(ids), k), -np.inf)
        for row in (row for batch in batches for row in batch.to_pylist()):
            list_vectors = deserialize_vectors({**row, "blocks": []})
            for start in range(0, len(list_vectors.ids), ROWS_PER_CHUNK):
                chunk = list_vectors.take(slice(start, start + ROWS_PER_CHUNK))
                scores = np.where(
                    ids[:, None] == chunk.ids, -np.inf, vectors @ chunk.originals.T
                )
                scores = np.hstack([best_scores, scores])
                top_indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best_scores = np.take_along_axis(scores, top_indices, axis=1)
                is_new = (top_indices >= k) & (best_scores > -np.inf)
                new_matches = {
                    "query": is_new.nonzero()[0],
                    "vec_id": chunk.ids[top_indices[is_new] - k],
                }
                list_ids = np.full(is_new.sum(), row["list"])
                yield pa.record_batch(
                    {**new_matches, "score": best_scores[is_new], "list": list_ids}
                )

    matches = index.lists.drop("blocks").mapInArrow(
        scan_partition, "query BIGINT, vec_id BIGINT, score DOUBLE, list BIGINT"
    )
    return top_k_per_query(matches, k).select("query", "list").toArrow()
