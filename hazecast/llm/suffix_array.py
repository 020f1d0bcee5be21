"""Find substrings shared by multiple token streams using the suffix array of their concatenation."""

import numpy as np

from hazecast.llm.batches import group_starts
from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes by their first `depth` tokens using prefix doubling (Manber and Myers, 1993).

    Returns their start positions in sorted order and an interval id for each. Adjacent suffixes share an interval if
    and only if their longest common prefix is at least `depth`. Sorting deeper would not change the intervals.
    """
    keys, sorted_depth = tokens, 1
    while True:
        order = np.argsort(keys)
        intervals = np.zeros(len(tokens), np.int64)
        intervals[group_starts(keys[order])] = 1
        np.cumsum(intervals, out=intervals)
        if sorted_depth >= min(depth, len(tokens)):
            return order, intervals - 1

        step = min(sorted_depth, depth - sorted_depth)
        ranks = np.empty_like(intervals)
        ranks[order] = intervals
        keys = ranks * (intervals[-1] + 1)
        keys[:-step] += ranks[step:]
        sorted_depth += step


def substring_intervals(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return positions, interval ids and stream ids of sorted suffixes whose first `length` tokens are in one stream.

    Stream i is `tokens[offsets[i]:offsets[i + 1]]`. Interval ids start at 0, with one per distinct substring.
    A longer shared substring is represented by all its substrings of this length.
    """
    positions, intervals = suffix_array(tokens, length)
    stream_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))[positions]
    in_bounds = positions + length <= offsets[stream_ids + 1]
    return (
        positions[in_bounds],
        np.cumsum(np.diff(intervals[in_bounds], prepend=-1) > 0) - 1,
        stream_ids[in_bounds],
    )


def count_streams(
    intervals: np.ndarray, stream_ids: np.ndarray, n_intervals: int
) -> np.ndarray:
    """Count the distinct streams per interval among the given suffixes."""
    n_streams = stream_ids.max(initial=0) + 1
    pairs = np.sort(intervals.astype(np.int64) * n_streams + stream_ids)
    return np.bincount(pairs[group_starts(pairs)] // n_streams, minlength=n_intervals)
