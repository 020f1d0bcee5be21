"""Executor-side regression forest training on binned features: full trees for a small group, or one level at a time.

Both methods choose the same splits. Labels are integer-valued and bootstrap weights are derived from each row's key,
so all sums are exact in any order. Both then apply `_gain` and break ties by the lowest feature index and split point.

A root node's code is `n_trees` plus its tree index, and the children of code c are 2c and 2c + 1.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF = -1
# An internal node sends bins up to and including `cut` to the left. `gain` is the split's squared error reduction.
NODE = np.dtype(
    [
        ("code", "<i8"),
        ("feature", "i1"),
        ("cut", "u1"),
        ("mean", "<f8"),
        ("gain", "<f8"),
    ]
)

# Labels are quantized to integers from 0 to this value.
LABEL_STEPS = 1 << 28

# Lookup table from 16 random bits to a row's bootstrap count: the quantiles of a Poisson distribution with mean 1.
_TIMES_DRAWN = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# Trees are grown in batches of about this many rows in total, which keeps the arrays in the CPU cache.
_ROWS_AT_ONCE = 8000

_FACTORS: dict[int, np.ndarray] = {}


def _hash_multiplier(tree: int) -> np.ndarray:
    """Return the odd multiplier a tree uses to mix row hashes. It is the same for every group."""
    if tree not in _FACTORS:
        _FACTORS[tree] = np.random.SeedSequence(tree).generate_state(1, np.uint64) | 1
    return _FACTORS[tree]


class Binned(NamedTuple):
    """Training data: one row of `bins` per feature, integer-valued `labels`, and a hash of each row's key."""

    bins: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray

    def weights(self, trees: Sequence[int]) -> np.ndarray:
        """Return each row's bootstrap count for each of the given trees."""
        multipliers = np.array([_hash_multiplier(int(tree)) for tree in trees])
        return _TIMES_DRAWN.take((multipliers * self.hashes >> 48).view(np.int64))


def _make_leaf_nodes(
    codes: np.ndarray, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Create leaf nodes. A tree with an empty bootstrap sample predicts the midpoint of the label range."""
    nodes = np.zeros(len(codes), NODE)
    nodes["code"], nodes["feature"] = codes, LEAF
    nodes["mean"] = np.where(
        weights > 0, totals / np.maximum(weights, 1), LABEL_STEPS / 2
    )
    return nodes


def _gain(
    left_total: np.ndarray,
    left_weight: np.ndarray,
    total: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    imbalance = left_total * weight - total * left_weight
    return (
        imbalance
        * imbalance
        / np.maximum(left_weight * (weight - left_weight) * weight, 1)
    )


def _split_nodes(
    nodes: np.ndarray,
    gains: np.ndarray,
    features: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    indices: np.ndarray | slice = slice(None),
) -> None:
    """Split nodes with positive gain in place, midway between the last left bin and the first right bin."""
    nodes["gain"][indices], nodes["feature"][indices] = gains, np.where(
        gains > 0, features, LEAF
    )
    nodes["cut"][indices] = np.where(gains > 0, (low.astype(int) + high - 1) // 2, 0)


def grow_full_trees(
    rows: Binned, trees: np.ndarray, n_trees: int, depth: int
) -> np.ndarray:
    """Grow the given trees on all rows of a group and return their nodes."""
    batches = np.array_split(
        trees, min(len(trees), len(trees) * len(rows.labels) // _ROWS_AT_ONCE + 1)
    )
    presorted = _Ranked.of(rows)
    return np.concatenate(
        [_grow_tree_batch(rows, presorted, batch, n_trees, depth) for batch in batches]
    )


class _Ranked(NamedTuple):
    """Row indices and bins, sorted by bin for each non-constant feature (or the first feature if all are constant)."""

    features: np.ndarray
    rows: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, rows: Binned) -> "_Ranked":
        non_constant = np.flatnonzero(np.ptp(rows.bins, axis=1))
        features = non_constant if len(non_constant) else np.arange(1)
        order = np.argsort(rows.bins[features], axis=1, kind="stable")
        return cls(
            features, order, np.take_along_axis(rows.bins[features], order, axis=1)
        )


def _grow_tree_batch(
    rows: Binned, presorted: _Ranked, trees: np.ndarray, n_trees: int, depth: int
) -> np.ndarray:
    """Grow a batch of trees. `samples[f]` lists their in-bag rows, grouped by node and sorted by the f-th presorted feature.

    Most nodes have fewer samples than a histogram would have cells, so cumulative sums over the samples are faster.
    A label total and its weight are the real and imaginary parts of one complex number, so a single pass sums both.
    """
    weights, (n_features, n_rows) = rows.weights(trees), presorted.rows.shape
    sample_stats = weights * (rows.labels + 1j)
    side_by_sample = np.zeros(weights.size, np.int8)
    samples = (
        presorted.rows[:, None, :] + n_rows * np.arange(len(trees))[:, None]
    ).ravel()
    bins = np.tile(presorted.bins, len(trees))
    codes = n_trees + trees
    sizes = np.count_nonzero(weights, axis=1)
    sums = sample_stats.sum(axis=1)
    active_indices = np.flatnonzero(
        ((weights > 0) & (sizes > 1)[:, None]).take(samples)
    ).reshape(n_features, -1)
    levels = [(codes, sums)]
    splits = []
    node_offset = 0

    for level in range(1, depth + 1):
        if not active_indices.size:
            break
        samples = samples.take(active_indices)
        bins = bins.take(active_indices).ravel()
        candidates = np.flatnonzero(sizes > 1)
        sizes, sums = sizes[candidates], sums[candidates]
        gains, split_points, left_sums = _find_best_splits(
            sample_stats.take(samples), bins, sizes, sums
        )
        (to_split,) = gains.nonzero()
        split_features, left_ends = np.divmod(split_points, samples.shape[1])
        splits.append(
            (
                node_offset + candidates[to_split],
                gains[to_split],
                presorted.features[split_features],
                bins[split_points],
                bins[split_points + 1],
            )
        )
        node_offset = node_offset + len(codes)
        parents = codes[candidates[to_split]]
        codes = np.concatenate([2 * parents, 2 * parents + 1])
        sums = np.concatenate([left_sums, sums[to_split] - left_sums])
        levels.append((codes, sums))
        if level == depth:
            break

        n_right = sizes.cumsum()[to_split] - left_ends - 1
        n_left = sizes[to_split] - n_right
        sizes = np.concatenate([n_left, n_right])
        child_starts = np.concatenate([split_points + 1 - n_left, split_points + 1])
        indices = (child_starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(
            sizes.sum()
        )
        side_by_sample.fill(LEAF)
        side_by_sample[samples.take(indices)] = (
            np.where(sizes > 1, codes & 1, LEAF).astype(np.int8).repeat(sizes)
        )
        sides = side_by_sample.take(samples)
        active_indices = np.hstack(
            [np.flatnonzero(sides == side).reshape(n_features, -1) for side in (0, 1)]
        )

    codes, sums = map(np.concatenate, zip(*levels))
    nodes = _make_leaf_nodes(codes, sums.real, sums.imag)
    if splits:
        indices, *split_params = map(np.concatenate, zip(*splits))
        _split_nodes(nodes, *split_params, indices)
    return nodes


def _find_best_splits(
    sample_stats: np.ndarray, bins: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain and, where it is positive, the left child's last index in `bins` and its sum.

    Splits are only possible where the bin increases, which is a small fraction of positions. Overwrites `sample_stats`.
    """
    split_points = np.flatnonzero(bins[:-1] < bins[1:])
    n_samples = sample_stats.shape[1]
    node_indices = (
        np.arange(len(sizes))
        .repeat(sizes)
        .take(split_points - split_points // n_samples * n_samples)
    )
    # Subtract each node's sum from the next node's first sample to reset the cumulative sum at node boundaries.
    sample_stats[:, sizes.cumsum()[:-1]] -= sums[:-1]
    left_sums = sample_stats.cumsum(axis=1, out=sample_stats).take(split_points)
    gains = _gain(
        left_sums.real,
        left_sums.imag,
        sums.real.take(node_indices),
        sums.imag.take(node_indices),
    )
    best_gains = np.zeros(len(sizes))
    best_indices = np.full(len(sizes), len(split_points))
    np.maximum.at(best_gains, node_indices, gains)
    tied_indices = np.flatnonzero(gains == best_gains.take(node_indices))
    np.minimum.at(best_indices, node_indices.take(tied_indices), tied_indices)
    return (
        best_gains,
        split_points[best_indices[best_gains > 0]],
        left_sums[best_indices[best_gains > 0]],
    )


def _frontier(nodes: np.ndarray, level: int) -> np.ndarray:
    """Return a view of the nodes at a tree's deepest level. `nodes` must be sorted by code."""
    return nodes[np.searchsorted(nodes["code"], nodes["code"][0] << level) :]


def root(tree: int, n_trees: int) -> np.ndarray:
    return _make_leaf_nodes(np.array([n_trees + tree]), np.zeros(1), np.zeros(1))


def histogram(
    rows: Binned, tree: int, nodes: np.ndarray, level: int, n_bins: int
) -> np.ndarray:
    """Compute partial label totals and weights per feature, frontier node and bin from a subset of a group's rows."""
    (weights,), n_rows = rows.weights([tree]), len(rows.labels)
    node_features = nodes["feature"].astype(np.int64)
    split_bins = nodes["cut"].copy()
    left_child = 2 * np.cumsum(node_features != LEAF) - 1
    samples = np.flatnonzero(weights)
    node_indices = np.zeros(len(samples), np.int64)
    for _ in range(level):
        split_features = node_features.take(node_indices)
        if (split_features == LEAF).any():
            samples, node_indices, split_features = (
                values[split_features != LEAF]
                for values in (samples, node_indices, split_features)
            )
        node_indices = left_child.take(node_indices) + (
            rows.bins.take(split_features * n_rows + samples)
            > split_bins.take(node_indices)
        )

    n_frontier, weights = len(_frontier(nodes, level)), weights[samples].astype(
        np.float64
    )
    cell_offsets = (node_indices - (len(nodes) - n_frontier)) * n_bins
    weighted_labels = weights * rows.labels[samples]
    sums = np.empty((2, len(rows.bins), n_frontier * n_bins))
    for feature_index, bins in enumerate(rows.bins):
        cells = cell_offsets + bins.take(samples)
        sums[:, feature_index] = [
            np.bincount(cells, values, n_frontier * n_bins)
            for values in (weighted_labels, weights)
        ]
    return sums


def grow_level(
    nodes: np.ndarray, sums: np.ndarray, level: int, n_bins: int
) -> np.ndarray:
    """Return the tree grown by one level, using histograms summed over all rows of its group."""
    nodes = nodes.copy()
    frontier = _frontier(nodes, level)
    if not len(frontier):
        return nodes
    totals, weights = (
        sums.reshape(2, -1, len(frontier), n_bins).cumsum(axis=3).transpose(0, 2, 1, 3)
    )
    frontier[:] = _make_leaf_nodes(
        frontier["code"], totals[:, 0, -1], weights[:, 0, -1]
    )
    gains = _gain(totals, weights, totals[..., -1:], weights[..., -1:]).reshape(
        len(frontier), -1
    )
    (features, low), node_indices = np.divmod(gains.argmax(axis=1), n_bins), np.arange(
        len(frontier)
    )
    totals, weights = totals[node_indices, features], weights[node_indices, features]
    _split_nodes(
        frontier,
        gains.max(axis=1),
        features,
        low,
        (weights > weights[node_indices, low, None]).argmax(axis=1),
    )

    def interleave_children(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.column_stack([left, right])[frontier["feature"] != LEAF].ravel()

    child_stats = (
        interleave_children(
            cumulative[node_indices, low],
            cumulative[:, -1] - cumulative[node_indices, low],
        )
        for cumulative in (totals, weights)
    )
    return np.concatenate(
        [
            nodes,
            _make_leaf_nodes(
                interleave_children(2 * frontier["code"], 2 * frontier["code"] + 1),
                *child_stats
            ),
        ]
    )
