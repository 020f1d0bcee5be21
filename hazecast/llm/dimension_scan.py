"""Adaptive dimension sampling (Gao and Long, 2023) for maximum inner product search over one inverted list.

After a random rotation, the first d of D coordinates are an unbiased sample of the distance between two unit vectors.
A candidate can only beat a query's k-th best score within a certain distance. After each block of columns, candidates
whose partial distance significantly exceeds that bound are pruned, and their remaining blocks are not read.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Allows for rounding error in single-precision distances, so that the final test never prunes a valid candidate.
_ROUNDING_TOLERANCE = 1e-4
_VALUES_PER_CHUNK = 2 << 20


class Vectors(NamedTuple):
    """Original vectors with their ids, norms, and rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: Sequence[np.ndarray]

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            [block[rows] for block in self.blocks],
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products in double precision, summing sequentially so that equal vectors tie exactly."""
    return np.cumsum(np.multiply(left, right, dtype=np.float64), axis=1)[:, -1]


class TopK:
    """Running top-k candidates for each query, best first. Empty slots have a score of negative infinity."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._floors = min_scores
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def score_to_reach(self, query_indices: np.ndarray) -> np.ndarray:
        return np.maximum(self._floors[query_indices], self.scores[query_indices, -1])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.score_to_reach(query_indices)
        affected_queries = np.unique(query_indices[meets_threshold])
        k = self.scores.shape[1]
        query_indices = np.concatenate(
            [affected_queries.repeat(k), query_indices[meets_threshold]]
        )
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids[meets_threshold]])
        scores = np.concatenate(
            [self.scores[affected_queries].ravel(), scores[meets_threshold]]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_indices],
            scores[top_indices],
        )


def prune_candidates(
    queries: Vectors, candidates: Vectors, min_scores: np.ndarray, margin_factor: float
) -> tuple[np.ndarray, ...]:
    """Return the query and candidate indices of the unpruned pairs. A larger `margin_factor` prunes less."""
    cumulative_dims = np.cumsum([block.shape[1] for block in queries.blocks])
    scanned_fractions = cumulative_dims / cumulative_dims[-1]
    # Coordinates are sampled without replacement, so the margin shrinks to zero at the last block.
    max_fractions = (
        scanned_fractions
        * (1 + margin_factor * np.sqrt((1 - scanned_fractions) / cumulative_dims)) ** 2
    )
    sq_radii = (
        2
        - 2 * (min_scores / queries.norms)[:, None] / candidates.norms
        + _ROUNDING_TOLERANCE
    )

    query_block = queries.blocks[0]
    candidate_block = candidates.blocks[0]
    partial_sq_dists = (
        (query_block * query_block).sum(axis=1)[:, None]
        + (candidate_block * candidate_block).sum(axis=1)
        - 2 * query_block @ candidate_block.T
    )
    rows, columns = np.nonzero(partial_sq_dists <= max_fractions[0] * sq_radii)
    partial_sq_dists = partial_sq_dists[rows, columns]
    sq_radii = sq_radii[rows, columns]
    for query_block, candidate_block, max_fraction in zip(
        queries.blocks[1:], candidates.blocks[1:], max_fractions[1:]
    ):
        diffs = query_block.take(rows, axis=0) - candidate_block.take(columns, axis=0)
        partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
        unpruned = np.flatnonzero(partial_sq_dists <= max_fraction * sq_radii)
        rows = rows[unpruned]
        columns = columns[unpruned]
        partial_sq_dists = partial_sq_dists[unpruned]
        sq_radii = sq_radii[unpruned]
    return rows, columns


def scan_list(
    queries: Vectors,
    query_indices: np.ndarray,
    members: Vectors,
    top_k: TopK,
    margin_factor: float,
) -> None:
    """Score a list's members against the queries at `query_indices` and update `top_k`, in memory-bounded chunks."""
    pairs_per_chunk = max(1, _VALUES_PER_CHUNK // members.originals.shape[1])
    members_per_chunk = min(len(members.ids), 256, pairs_per_chunk)
    for chunk_indices in np.array_split(
        query_indices, -(-len(query_indices) * members_per_chunk // pairs_per_chunk)
    ):
        query_chunk = queries.take(chunk_indices)
        for start in range(0, len(members.ids), members_per_chunk):
            candidates = members.take(slice(start, start + members_per_chunk))
            rows, columns = prune_candidates(
                query_chunk,
                candidates,
                top_k.score_to_reach(chunk_indices),
                margin_factor,
            )
            is_not_self = query_chunk.ids[rows] != candidates.ids[columns]
            rows = rows[is_not_self]
            columns = columns[is_not_self]
            scores = inner_products(
                query_chunk.originals[rows], candidates.originals[columns]
            )
            top_k.offer(chunk_indices[rows], candidates.ids[columns], scores)
