"""Approximate nearest neighbours by inner product, using adaptive dimension scans of a `VectorIndex`'s probed lists.

Queries are routed to shards in blocks. Each query scans the shard of its nearest list first. Its k-th best score
there is the initial lower bound for all other shards, so they prune candidates from the start and few results are
shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
)

from hazecast.llm.dimension_scan import TopK, scan_list
from hazecast.llm.probing import (
    ProbeCounts,
    top_k_per_query,
    select_probe_lists,
    tune_probes_for_recall,
    cogroup_query_blocks,
)
from hazecast.llm.vector_index import (
    InvertedFile,
    VectorIndex,
    deserialize_vectors,
    select_valid_vectors,
)
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import Writer, intermediate_tables, materialize

register_pickle_by_value(__name__)

_QUERIES_PER_BLOCK = 2048
_MATCHES_SCHEMA = "query BIGINT, query_id BIGINT, vec_id BIGINT, score DOUBLE"


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    probes: int | None = None,
    pruning_margin: float = 2.1,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query row.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact inner product as `score`.

    `probes` is the number of lists each query scans. By default it is tuned to the smallest number that reaches
    `recall` on a sample of the queries. A query scans more lists if those hold fewer than `k` candidates, so it gets
    `k` results or all candidates. Ties go to the smaller id, and rows with the query's own id are excluded. Duplicate
    query rows each get their own results. A query's candidates are the vectors of the same dimension. It gets no rows
    if there are none, or if `select_valid_vectors` filters it out. Other columns are ignored.
    """
    queries = select_valid_vectors(queries, id_column, vector_column)
    results = (
        _search_inverted_file(
            inverted_file,
            queries.where(size("vector") == dimension),
            k,
            recall,
            probes,
            pruning_margin,
        )
        for dimension, inverted_file in index.files.items()
    )
    return reduce(DataFrame.unionByName, results)


def _search_inverted_file(
    index: InvertedFile,
    queries: DataFrame,
    k: int,
    recall: float,
    probes: int | None,
    pruning_margin: float,
) -> DataFrame:
    with intermediate_tables("neighbours") as write_table:
        queries = write_table(
            queries.withColumn("query", monotonically_increasing_id())
        )
        probe_counts = (
            ProbeCounts(probes, probes)
            if probes
            else tune_probes_for_recall(index, queries, k, recall)
        )
        routes = write_table(
            _route_queries_to_shards(
                select_probe_lists(index, queries, probe_counts, k, write_table)
            )
        )
        unbounded_queries = queries.withColumn("floor", lit(None).cast("double"))
        first_matches = write_table(
            _scan_shards(
                index,
                routes.where("is_first"),
                unbounded_queries,
                k,
                pruning_margin,
                write_table,
            )
        )
        lower_bounds = first_matches.groupBy("query").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        other_matches = _scan_shards(
            index,
            routes.where("NOT is_first"),
            queries.join(lower_bounds, "query", "left"),
            k,
            pruning_margin,
            write_table,
        )
        top_matches = top_k_per_query(
            first_matches.unionByName(other_matches), k
        ).select("query_id", "rank", "vec_id", "score")
        return materialize(top_matches, "nearest")


def _route_queries_to_shards(probe_lists: DataFrame) -> DataFrame:
    """Return one row per query and target shard, with the lists to scan in that shard."""
    list_shards = probe_lists.withColumn(
        "shard", explode(sequence("first_shard", "last_shard"))
    )
    is_first = expr("bool_or(turn = 1 AND shard = first_shard)")
    return list_shards.groupBy("query", "shard").agg(
        collect_list("list").alias("lists"), is_first.alias("is_first")
    )


def _scan_shards(
    index: InvertedFile,
    routes: DataFrame,
    queries: DataFrame,
    k: int,
    pruning_margin: float,
    write_table: Writer,
) -> DataFrame:
    """Return the top `k` matches per query and shard that score at least the query's `floor`.

    A hot shard is scanned by multiple tasks.
    """
    layout = index.layout

    def scan_shard(query_block: pa.Table, lists: pa.Table) -> pa.Table:
        encoded_queries = layout.value.codebook.encode(query_block)
        top_k = TopK(query_block["floor"].fill_null(-np.inf).to_numpy(), k)
        probe_lists = query_block["lists"].combine_chunks()
        list_ids = probe_lists.flatten().to_numpy()
        query_indices = pc.list_parent_indices(probe_lists).to_numpy()
        for row in (
            lists.filter(pc.field("list").isin(np.unique(list_ids)))
            .sort_by("list")
            .to_pylist()
        ):
            scan_list(
                encoded_queries,
                query_indices[list_ids == row["list"]],
                deserialize_vectors(row),
                top_k,
                pruning_margin,
            )
        rows, columns = np.nonzero(top_k.scores > -np.inf)
        matches = {
            "vec_id": top_k.ids[rows, columns],
            "score": top_k.scores[rows, columns],
        }
        return pa.table(
            {
                "query": query_block["query"].take(rows),
                "query_id": encoded_queries.ids[rows],
                **matches,
            }
        )

    return cogroup_query_blocks(
        routes,
        queries,
        index.lists,
        "shard",
        _QUERIES_PER_BLOCK,
        scan_shard,
        _MATCHES_SCHEMA,
        write_table,
    )
