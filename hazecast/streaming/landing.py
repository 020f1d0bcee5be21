"""Helpers for streaming Parquet files from landing folders and running jobs on those streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazecast.sources.tables import with_finite_values


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in a landing folder. Each path is read once, so a revision needs a new file name."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_finite_values(reader.parquet(folder))


def replay_table(
    df: DataFrame, folder: str, hash_columns: Sequence[str], batches: int = 3
) -> DataFrame:
    """Stream all rows of a table, unchanged, to reprocess history with a streaming job.

    Rows are hashed on `hash_columns` into batches of similar size, regardless of event time.
    """
    # Write each batch separately, because a partitioned write would sort each task's entire input.
    for batch_index in range(batches):
        df.where(
            pmod(xxhash64(*hash_columns), lit(batches)) == batch_index
        ).write.parquet(f"{folder}/_batch={batch_index}")
    n_files = len(df.sparkSession.read.schema(df.schema).parquet(folder).inputFiles())
    return read_landing(
        df.sparkSession, folder, df.schema, math.ceil(n_files / batches)
    )


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> DataStreamWriter:
    """Build a `foreachBatch` writer. A restart replays the uncommitted batch, so `process_batch` must be idempotent."""
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def catch_up(job: DataStreamWriter) -> None:
    """Process all available data, then stop. To keep a job running, set a trigger and start it instead."""
    job.trigger(availableNow=True).start().awaitTermination()
