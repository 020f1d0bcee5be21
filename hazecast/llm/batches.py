"""Arrow batch utilities for Python tasks: size-bounded slicing, group-aligned rebatching, and word hashing."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

_BYTES_PER_ROW = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured. Results are unaffected.

    An executor holds several off-heap copies of each batch, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")


def releasing_memory[T](
    task: Callable[[Iterator[T]], Iterator[T]],
) -> Callable[[Iterator[T]], Iterator[T]]:
    """Decorate a task to release unused memory to the OS between batches and on completion.

    Python workers are reused, so each would otherwise retain the peak usage of both allocators in all later stages.
    """

    def release_memory() -> None:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def iter_with_release(batches: Iterator[T]) -> Iterator[T]:
        for batch in batches:
            release_memory()
            yield batch

    @wraps(task)
    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        yield from task(iter_with_release(batches))
        release_memory()

    return wrapper


def slice_by_bytes(
    texts: pa.Array, n_bytes: int = 1 << 20, extra_columns: Iterable[pa.Array] = ()
) -> list[slice]:
    """Return consecutive row slices of about `n_bytes` each, counting `extra_columns`. Texts are never split."""
    sizes = (
        sum(
            pc.binary_length(column).to_numpy().astype(np.int64)
            for column in (texts, *extra_columns)
        )
        + _BYTES_PER_ROW
    )
    return group_slices((np.cumsum(sizes) - sizes) // n_bytes)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def group_slices(keys: np.ndarray) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise([*group_starts(keys).tolist(), len(keys)])
    ]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches sorted by `keys` to group boundaries, and yield each batch with its group slices.

    With many small groups this is much cheaper than `applyInArrow`, which sends each group separately.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        if batch.num_rows:
            *groups, last_group = group_slices(
                np.rec.fromarrays([batch[key].to_numpy() for key in keys])
            )
            pending_group = batch[last_group]
            if groups:
                yield batch[: last_group.start], groups
    if pending_group is not None:
        yield pending_group, [slice(0, pending_group.num_rows)]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def hash_sequences(sequences: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of unsigned integers along the last axis."""
    hashes = np.ones(sequences.shape[:-1], np.uint64)
    for position in range(sequences.shape[-1]):
        hashes *= np.uint64(_STEP)
        hashes += sequences[..., position]
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view with one row per window of `width` consecutive values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Splitting produces an empty token for leading or trailing whitespace.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return hashes[encoded.indices.to_numpy()[is_word]], offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )
