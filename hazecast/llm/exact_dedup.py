"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its text digests into runs, which are then merged over several binomial exchange rounds. In
each round, nodes whose IDs differ only in that round's digit exchange runs, and each node merges the digest range
assigned to its digit. Every range therefore has its own merge tree, and no node holds more than its share of the
data. A merge keeps one entry per distinct text, so heavily duplicated texts do not cause skew.

To guard against collisions, entries with equal digests are merged only if the text length and a second,
independent hash also match. Finding duplicates never shuffles the texts themselves.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    sha2,
    unhex,
    when,
)

from hazecast.llm.batches import group_slices, group_starts
from hazecast.llm.columns import cast_id, text_key
from hazecast.llm.joins import filter_kept_rows, lookup_join
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import materialize

register_pickle_by_value(__name__)

KeepPolicy = Literal["smallest", "largest"]

# A fingerprint is a 32-byte digest (the sort key for runs) followed by 16 bytes that guard against collisions.
_FINGERPRINT_BYTES = 48
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{_FINGERPRINT_BYTES}"),
        ("rank", "<i8"),
        ("n_rows", "<i8"),
        ("has_id", "?"),
    ]
)
_RUNS_SCHEMA = "node INT, run BINARY"
_GROUPS_SCHEMA = "fingerprint BINARY, rank BIGINT, n_rows BIGINT"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _merge(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge sorted runs, keeping the minimum rank per fingerprint. The stable sort acts as a k-way merge."""
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    starts = group_starts(entries["fingerprint"])
    merged = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("n_rows", np.add),
        ("has_id", np.logical_or),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _merge_serialized_runs(runs: pa.Table) -> np.ndarray:
    return _merge(np.frombuffer(run.as_buffer(), _ENTRY_DTYPE) for run in runs["run"])


def _find_duplicate_groups(runs: pa.Table) -> pa.Table:
    entries = _merge_serialized_runs(runs)
    entries = entries[entries["n_rows"] > 1]
    buffers = [None, pa.py_buffer(entries["fingerprint"].tobytes())]
    fingerprints = pa.Array.from_buffers(
        pa.binary(_FINGERPRINT_BYTES), len(entries), buffers
    ).cast(pa.binary())
    ranks = pa.array(entries["rank"].copy(), mask=~entries["has_id"])
    return pa.table(
        {"fingerprint": fingerprints, "rank": ranks, "n_rows": entries["n_rows"].copy()}
    )


@dataclass(frozen=True)
class MergeTree:
    """A merge topology of `radix ** rounds` nodes that exchange runs in groups of `radix`."""

    radix: int
    rounds: int

    @classmethod
    def spanning(cls, n_nodes: int, fan_in: int) -> "MergeTree":
        rounds = next(rounds for rounds in count(1) if fan_in**rounds >= n_nodes)
        return cls(
            next(radix for radix in count(2) if radix**rounds >= n_nodes), rounds
        )

    @property
    def n_nodes(self) -> int:
        return self.radix**self.rounds

    def send(self, run: np.ndarray, node: int, level: int) -> pa.RecordBatch:
        """Split a node's run by digest range into one slice per target node in this round."""
        stride = self.radix ** (self.rounds - 1 - level)
        leading_bits = np.frombuffer(
            run["fingerprint"].astype("S4").tobytes(), ">u4"
        ).astype(np.int64)
        digits = (leading_bits * self.n_nodes >> 32) // stride % self.radix
        target_nodes = node + (digits - node // stride % self.radix) * stride
        slices = group_slices(target_nodes)
        nodes = pa.array([target_nodes[part.start] for part in slices], pa.int32())
        return pa.record_batch(
            {"node": nodes, "run": [run[part].tobytes() for part in slices]}
        )

    def _leaves(self, entries_df: DataFrame, n_partitions: int) -> DataFrame:
        def build_sorted_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            nodes = count(TaskContext.get().partitionId(), n_partitions)
            for node, batch in zip(nodes, filter(len, batches)):
                run = np.ones(len(batch), _ENTRY_DTYPE)
                run["fingerprint"] = batch["fingerprint"].to_numpy(zero_copy_only=False)
                run["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
                run["has_id"] = batch["rank"].is_valid()
                yield self.send(_merge([run]), node % self.n_nodes, 0)

        return entries_df.mapInArrow(build_sorted_runs, _RUNS_SCHEMA)

    def _next_round(self, runs: DataFrame, level: int) -> DataFrame:
        def merge_and_send(node_runs: pa.Table) -> pa.Table:
            return pa.table(
                self.send(
                    _merge_serialized_runs(node_runs),
                    node_runs["node"][0].as_py(),
                    level,
                )
            )

        return runs.groupBy("node").applyInArrow(merge_and_send, _RUNS_SCHEMA)

    def merge(self, entries_df: DataFrame, n_partitions: int) -> DataFrame:
        """Return the minimum `rank` and the row count `n_rows` for each duplicated `fingerprint`."""
        runs = self._leaves(entries_df, n_partitions)
        for level in range(1, self.rounds):
            runs = self._next_round(runs, level)
        return runs.groupBy("node").applyInArrow(_find_duplicate_groups, _GROUPS_SCHEMA)


def find_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 16,
    entries_per_node: int = 500_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, the 32-byte `digest` and `text_key` for each input row.

    Among byte-identical texts, the row with the smallest or largest ID is kept, depending on `keep`.
    Null text is treated as an empty string, and texts are hashed in full regardless of length. A null ID is kept
    only if every ID in its group is null. Repeated rows each count toward `group_size` and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    # Bitwise NOT reverses the sort order of IDs, and applying it again restores the original values.
    apply_order = {"smallest": col, "largest": bitwise_not}[keep]
    text = coalesce(col(text_column).cast("string"), lit(""))
    hashed_df = docs_df.select(
        cast_id(id_column).alias("doc_id"),
        digest(text).alias("digest"),
        octet_length(text).alias("n_bytes"),
        text_key(text_column).alias("text_key"),
    )
    check_bytes = (
        unhex(lpad(F.hex(name), 16, "0")) for name in ("n_bytes", "text_key")
    )
    hashed_df = materialize(hashed_df, "digests").withColumn(
        "fingerprint", concat("digest", *check_bytes)
    )

    entries_df = hashed_df.select("fingerprint", apply_order("doc_id").alias("rank"))
    n_partitions = entries_df.rdd.getNumPartitions()
    tree = MergeTree.spanning(
        max(
            len(hashed_df.inputFiles()), math.ceil(hashed_df.count() / entries_per_node)
        ),
        fan_in,
    )
    groups_df = materialize(tree.merge(entries_df, n_partitions), "exact-groups")

    keep_id = when(col("n_rows").isNull(), col("doc_id")).otherwise(apply_order("rank"))
    return lookup_join(
        hashed_df, groups_df, "fingerprint", "left", load="n_rows"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "text_key",
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepPolicy = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one full row of `docs_df` per distinct text, even if rows are repeated or have null IDs."""
    duplicates_df = find_exact_duplicates(docs_df, keep, id_column, text_column).where(
        "group_size > 1"
    )
    return filter_kept_rows(docs_df, duplicates_df, id_column, text_column)
