"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Raw embeddings share a large mean and a few dominant directions, which makes them all look similar. The covariance
matrix is never materialized. Each pass multiplies it by a thin matrix Q: every task centres its rows X and sums
X^T X Q, and a tree reduction combines the partial sums. No vectors are shuffled, and network traffic grows only
linearly with the dimension.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, count, size, struct, when

from hazecast.llm.batches import lists_to_matrix
from hazecast.llm.columns import clean_vector
from hazecast.llm.subspace_iteration import ROUNDING_TOLERANCE, leading_eigenpairs
from hazecast.models.shipping import register_pickle_by_value
from hazecast.operators.reduction import tree_sum
from hazecast.settings import SEED
from hazecast.sources.workspace import materialized

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

_VALUES_PER_BLOCK = 1 << 15
# Components below this fraction of the largest variance are mostly rounding noise.
_ZERO_TOLERANCE = 100 * ROUNDING_TOLERANCE


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the `mean`, and unit-norm `components` as columns in descending order of variance."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


@dataclass(frozen=True)
class _Blocks:
    """Vectors of the same dimension, packed into binary blocks to avoid per-value conversion on each pass."""

    packed: DataFrame
    dimension: int

    @classmethod
    def of(cls, vectors: DataFrame, dimension: int) -> "_Blocks":
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for matrix in (lists_to_matrix(batch["vector"]) for batch in batches):
                blocks = np.array_split(
                    matrix, min(len(matrix), matrix.size // _VALUES_PER_BLOCK + 1)
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        {"values": block.tobytes(), "type": block.dtype.str}
                        for block in blocks
                    ]
                )

        matching_vectors = vectors.where(size("vector") == dimension)
        return cls(
            matching_vectors.mapInArrow(pack, "values BINARY, type STRING"), dimension
        )

    def total(
        self, centre: np.ndarray, block_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the flattened sum of `block_fn(block - centre)` over all blocks, in double precision."""
        dimension = self.dimension

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                for values, dtype in zip(batch["values"], batch["type"].to_pylist()):
                    yield block_fn(
                        np.frombuffer(values.as_buffer(), dtype).reshape(-1, dimension)
                        - centre
                    )

        return tree_sum(self.packed, map_blocks)


def fit_whitening(
    df: DataFrame,
    n_components: int,
    vector_column: str = "embedding",
    tolerance: float = 1e-12,
    seed: int = SEED,
) -> Whitening:
    """Fit on all non-null, non-empty vectors with only finite values, using the population covariance (divisor n).

    Zero vectors and duplicate rows are included. If dimensions differ, the most common is used, with ties going to
    the largest. Each component's residual is verified to be within `tolerance` relative to its variance, or as small
    as rounding allows. Its largest-magnitude entry is positive, and components with equal variance may be any
    orthogonal directions. Zero-variance directions are dropped, so identical vectors or empty input give no
    components. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("Whitening needs at least one component.")
    vectors = df.select(clean_vector(df, vector_column).alias("vector"))
    n_rows, dimension = _most_common_length(vectors)
    if not n_rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)

    with materialized(_Blocks.of(vectors, dimension).packed, "vector-blocks") as packed:
        blocks = _Blocks(packed, dimension)
        mean = np.zeros(dimension)
        # The second pass corrects the first's rounding error, which matters if the mean is much larger than the spread.
        for _ in range(2):
            mean = mean + blocks.total(mean, lambda x: x.sum(axis=0)) / n_rows
        (sum_squares,) = blocks.total(mean, lambda x: np.square(x).sum())
        if not 0 < sum_squares < np.inf:
            return Whitening(
                n_rows,
                mean,
                np.zeros((dimension, 0)),
                np.zeros(0),
                sum_squares / n_rows,
            )

        def multiply_covariance(basis: np.ndarray) -> np.ndarray:
            return blocks.total(
                mean, lambda x: x.T @ (x @ basis / sum_squares)
            ).reshape(basis.shape)

        var_ratios, components, residuals, n_passes = leading_eigenpairs(
            multiply_covariance, dimension, n_components, tolerance, seed
        )

    has_variance = var_ratios > _ZERO_TOLERANCE * var_ratios[0]
    var_ratios = var_ratios[has_variance]
    components = components[:, has_variance]
    log.info(
        "%d passes certified %d components to %.1e.",
        n_passes,
        len(var_ratios),
        (residuals[has_variance] / var_ratios).max(),
    )
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(var_ratios))]
    )
    return Whitening(
        n_rows,
        mean,
        components * signs,
        var_ratios * sum_squares / n_rows,
        sum_squares / n_rows,
    )


def whiten(
    df: DataFrame,
    whitening: Whitening,
    vector_column: str = "embedding",
    output_column: str = "whitened",
) -> DataFrame:
    """Add or replace `output_column` with the whitened vector, preserving all rows and other columns.

    The output is null if the vector is null, contains a null or non-finite value, or does not match the fitted dimension.
    """
    mean = whitening.mean
    weights = whitening.components / np.sqrt(whitening.variances)

    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean)) - mean
        ) @ weights
        offsets = pa.array(
            np.append(0, is_valid.cumsum()) * weights.shape[1], pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=vectors.is_null())

    vector = when(size(vector_column) == len(mean), clean_vector(df, vector_column))
    return df.withColumn(output_column, arrow_udf(project, "ARRAY<DOUBLE>")(vector))


def identity_error(df: DataFrame, vector_column: str = "whitened") -> float | None:
    """Return the maximum absolute difference between the covariance and the identity, or None if no vector is valid."""
    vectors = df.select(clean_vector(df, vector_column).alias("vector"))
    n_rows, dimension = _most_common_length(vectors)
    if not n_rows:
        return None
    blocks = _Blocks.of(vectors, dimension)
    mean = blocks.total(np.zeros(dimension), lambda x: x.sum(axis=0)) / n_rows
    return float(
        np.abs(
            blocks.total(mean, lambda x: x.T @ x) / n_rows - np.eye(dimension).ravel()
        ).max()
    )


def _most_common_length(vectors: DataFrame) -> tuple[int, int]:
    """Return `(count, length)` for the most common vector length."""
    counts = vectors.groupBy(array_size("vector").alias("length")).agg(
        count("vector").alias("n_rows")
    )
    return counts.agg(F.max(struct("n_rows", "length"))).first()[0] or (0, 0)
