"""Sum arrays across any number of partitions using tree aggregation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FAN_IN = 256

# Maps a partition's record batches to zero or more arrays to be summed, all of the same shape.
PartitionTermsFn = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def tree_sum(
    df: DataFrame, terms_fn: PartitionTermsFn, fan_in: int = FAN_IN
) -> np.ndarray:
    """Return the flattened element-wise sum of the arrays from `terms_fn`, which must yield at least one overall.

    Each merge, including the final one on the driver, adds at most `fan_in` partial sums in partition order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.ravel(term).astype(np.float64) for term in terms_fn(batches))
        if np.ndim(total):
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "total": [total.tobytes()]}
            )

    def sum_branch(partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            {
                "task": partial_sums["branch"][:1],
                "total": [_add_partial_sums(partial_sums).tobytes()],
            }
        )

    partial_sums, max_task_id = (
        df.mapInArrow(sum_partition, "task BIGINT, total BINARY"),
        df.rdd.getNumPartitions() - 1,
    )
    while max_task_id := max_task_id // fan_in:
        branches = partial_sums.selectExpr("*", f"task DIV {fan_in} AS branch").groupBy(
            "branch"
        )
        partial_sums = branches.applyInArrow(sum_branch, partial_sums.schema)
    return _add_partial_sums(partial_sums.toArrow())


def _add_partial_sums(partial_sums: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer())
        for total in partial_sums.sort_by("task")["total"]
    )
