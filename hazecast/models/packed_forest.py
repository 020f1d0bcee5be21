"""Binary serialization of trees, so that the forests of many thousands of cities can be stored as table rows.

Nodes are stored in level order, so no child pointers are needed: the children of the k-th internal node are
the k-th pair of nodes after the roots. Each node holds a feature index, or `LEAF`, and one value: the
split threshold, or the leaf's prediction min-max scaled by the label range.
"""

import struct
from collections.abc import Sequence

import numpy as np

from hazecast.models.shipping import register_pickle_by_value
from hazecast.models.tree_math import LABEL_STEPS, LEAF

register_pickle_by_value(__name__)

# Tree count, minimum label and maximum label.
_HEADER = "<qdd"
_HEADER_BYTES = struct.calcsize(_HEADER)


def to_float32(values: np.ndarray) -> np.ndarray:
    """Cast features or thresholds to the precision used for split comparisons. Values that overflow become infinite."""
    with np.errstate(over="ignore"):
        return values.astype(np.float32)


def pack(
    nodes: np.ndarray,
    n_trees: int,
    thresholds: np.ndarray,
    min_label: float,
    max_label: float,
) -> bytes:
    nodes = nodes[np.argsort(nodes["code"])]
    features = nodes["feature"]
    values = np.where(
        features == LEAF,
        nodes["mean"] / LABEL_STEPS,
        thresholds[features, nodes["cut"]],
    )
    return (
        struct.pack(_HEADER, n_trees, min_label, max_label)
        + values.astype("<f4").tobytes()
        + features.tobytes()
    )


def predict(parts: Sequence[bytes], x: np.ndarray) -> np.ndarray:
    """Return the mean prediction over all trees in the serialized parts of one forest."""
    tree_counts, (min_label, *_), (max_label, *_) = zip(
        *(struct.unpack_from(_HEADER, part) for part in parts)
    )
    scaled_mean = sum(
        _sum_leaf_values(part, to_float32(x)) for part in sorted(parts)
    ) / sum(tree_counts)
    return np.clip(
        min_label * (1 - scaled_mean) + max_label * scaled_mean, min_label, max_label
    )


def _sum_leaf_values(part: bytes, x: np.ndarray) -> np.ndarray:
    n_trees = struct.unpack_from(_HEADER, part)[0]
    n_nodes = (len(part) - _HEADER_BYTES) // 5
    values = np.frombuffer(part, "<f4", n_nodes, _HEADER_BYTES)
    features = np.frombuffer(part, np.int8, n_nodes, _HEADER_BYTES + 4 * n_nodes)
    # Leaves point to themselves, so a row that reaches one stays there regardless of its feature values.
    is_leaf = features == LEAF
    left_child = np.where(
        is_leaf, np.arange(n_nodes), n_trees + 2 * (np.cumsum(~is_leaf) - 1)
    )
    thresholds = np.where(is_leaf, np.inf, values)
    split_features = features.clip(min=0)

    def score_batch(batch: np.ndarray) -> np.ndarray:
        nodes = np.tile(np.arange(n_trees), (len(batch), 1))
        row_offsets = np.arange(len(batch))[:, None] * x.shape[1]
        while not is_leaf.take(nodes).all():
            nodes = left_child.take(nodes) + (
                batch.take(row_offsets + split_features.take(nodes))
                > thresholds.take(nodes)
            )
        return values.take(nodes).sum(axis=1, dtype=np.float64)

    return np.concatenate(
        [score_batch(batch) for batch in np.array_split(x, len(x) // 2000 + 1)]
    )
