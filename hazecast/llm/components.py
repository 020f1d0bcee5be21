"""Connected components by iterative graph contraction (based on Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from hazecast.llm.joins import lookup_join
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import Writer

register_pickle_by_value(__name__)

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, materialize: Writer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node `id` in the (`a`, `b`) edges with the smallest id in its component as `label`.

    Each iteration merges every node with a neighbour and drops intra-cluster edges, which takes a logarithmic
    number of iterations. Once at most `edges_per_task` edges remain, a single task resolves them.
    """
    edges = materialize(edges.select("a", "b"))
    cluster_levels = []
    for level in count():
        cluster_levels.append(materialize(_cluster_nodes(edges, level, materialize)))
        edges = materialize(_contract_edges(edges, cluster_levels[-1]))
        if edges.count() <= edges_per_task:
            break

    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_components, "id BIGINT, label BIGINT")
    )
    for clusters in reversed(cluster_levels):
        merged = lookup_join(
            clusters, labels.selectExpr("id AS label", "label AS root"), "label", "left"
        )
        labels = materialize(merged.selectExpr("id", "coalesce(root, label) AS label"))
    return labels


def _cluster_nodes(edges: DataFrame, level: int, materialize: Writer) -> DataFrame:
    """Cluster nodes by their lowest-ranked neighbour (themselves included), and label each cluster with a small id.

    Ranking by id collapses a star in one iteration but barely shortens a sorted chain. Ranking by hash does the
    reverse, so iterations alternate between the two.
    """
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS id, b AS other), struct(b AS id, a AS other)))"
    )

    def build_rank_key(node_column: str) -> Column:
        priority = xxhash64(node_column, lit(level)) if level % 2 else lit(0)
        return struct(priority.alias("draw"), col(node_column).alias("id"))

    representative = F.min(least(build_rank_key("id"), build_rank_key("other")))["id"]
    clusters = directed_edges.groupBy("id").agg(
        representative.alias("label"), F.count("*").alias("degree")
    )
    if level % 2 == 0:
        return clusters
    clusters = materialize(clusters)
    cluster_min_ids = materialize(
        clusters.groupBy("label").agg(
            F.min("id").alias("name"), F.count("*").alias("size")
        )
    )
    return lookup_join(clusters, cluster_min_ids, "label", load="size").selectExpr(
        "id", "name AS label", "degree"
    )


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = clusters.selectExpr(
            f"id AS {endpoint}", f"label AS label_{endpoint}", "degree"
        )
        edges = lookup_join(edges, labels, endpoint, load="degree").drop("degree")
    inter_cluster_edges = edges.where("label_a != label_b")
    return inter_cluster_edges.selectExpr(
        "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
    ).distinct()


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    yield pa.record_batch(
        {
            "id": ids,
            "label": ids[
                local_connected_components(endpoints.reshape(2, -1), len(ids))
            ],
        }
    )


def local_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Compute connected components in memory. Nodes are numbered from 0, and each column of `edges` is one edge."""
    roots = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
