"""Scratch folders and intermediate tables, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet options for long strings and arrays. Row groups are kept small because readers decompress each one whole.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Writes a DataFrame to storage and returns the materialized copy.
Writer = Callable[[DataFrame], DataFrame]
Options = Mapping[str, str] | None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the checkpoint folder. It is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def find_unused_path(spark: SparkSession, path: str) -> str:
    """Return `path`, adding a numeric suffix if it already exists from an earlier attempt."""
    candidates = chain([path], (f"{path}-{number}" for number in count(2)))
    return next(
        candidate for candidate in candidates if not filesystem.exists(spark, candidate)
    )


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: Sequence[str], options: Options
) -> DataFrame:
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(
        f"{folder}/rows"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    options: Options = None,
) -> DataFrame:
    """Write rows to scratch storage and read them back, so that they are computed once and survive executor loss."""
    return _write_and_read_back(
        rows, make_scratch_folder(rows.sparkSession, purpose), partition_by, options
    )


@contextmanager
def materialized(
    rows: DataFrame, purpose: str, options: Options = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the context exits. Intended for long-running jobs."""
    folder = make_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _write_and_read_back(rows, folder, (), options)
    finally:
        filesystem.remove_temporary_folder(rows.sparkSession, folder)


@contextmanager
def intermediate_tables(purpose: str, options: Options = None) -> Iterator[Writer]:
    """Yield a function that materializes DataFrames. All copies are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows, purpose, options))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows until the context exits, preserving their partitioning. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
