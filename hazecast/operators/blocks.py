"""Range-partitioned sorted blocks and distributed exact quantiles for groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from hazecast.operators.crowding import shuffle_partitions
from hazecast.sources.workspace import materialize

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_place"


def split_into_sorted_blocks(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition rows into sorted blocks of similar size, regardless of the value distribution.

    `BLOCK_COLUMN` increases with the sort order, and `POSITION_COLUMN` increases by one per row within a block.
    The result is materialized so that every reader and every retried task sees the same block boundaries.
    """
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    indexed_df = sorted_df.withColumns(
        {
            BLOCK_COLUMN: spark_partition_id(),
            POSITION_COLUMN: monotonically_increasing_id(),
        }
    )
    return materialize(indexed_df, "sorted-blocks")


def repartition_by_block(blocks_df: DataFrame) -> DataFrame:
    """Restore one partition per block. Hash partitioning so few block IDs would cause collisions."""
    return blocks_df.repartitionById(
        shuffle_partitions(blocks_df.sparkSession), BLOCK_COLUMN
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    fractions: Sequence[float],
) -> DataFrame:
    """Return an array of exact quantiles per group and named value, interpolated like Spark's `percentile`.

    `percentile` holds all of a group's distinct values in one task's memory. This function instead counts them,
    sorts them into blocks, and ranks rows only in the blocks that contain a target rank.
    """
    group_keys = [*keys, "_measure"]
    unpivoted = posexplode(array(*(value.cast("double") for value in values.values())))
    non_null_df = df.select(*keys, unpivoted.alias("_measure", "_value")).where(
        "_value IS NOT NULL"
    )
    blocks_df = split_into_sorted_blocks(
        non_null_df.groupBy(*group_keys, "_value").count(), [*group_keys, "_value"]
    )

    group_window = Window.partitionBy(*group_keys)
    block_ranges_df = blocks_df.groupBy(*group_keys, BLOCK_COLUMN).agg(
        F.sum("count").alias("_size")
    )
    block_ranges_df = block_ranges_df.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy(BLOCK_COLUMN))
            - col("_size"),
            "_last": F.sum("_size").over(group_window) - 1,
        }
    )
    ranks = [f"({fraction}D * _last)" for fraction in fractions]
    target_blocks_df = block_ranges_df.where(
        " OR ".join(
            f"(ceil({rank}) >= _below AND floor({rank}) < _below + _size)"
            for rank in ranks
        )
    )

    cumulative_count = col("_below") + F.sum("count").over(
        Window.partitionBy(*group_keys, BLOCK_COLUMN).orderBy("_value")
    )
    ranked_df = repartition_by_block(
        blocks_df.join(target_blocks_df, [*group_keys, BLOCK_COLUMN])
    ).withColumn("_reached", cumulative_count)
    quantiles_df = ranked_df.groupBy(*group_keys, "_last").agg(
        array(*map(_interpolate_at_rank, ranks)).alias("_quantiles")
    )
    pivot_exprs = (
        expr(f"max(if(_measure = {i}, _quantiles, NULL)) AS {name}")
        for i, name in enumerate(values)
    )
    return quantiles_df.groupBy(*keys).agg(*pivot_exprs)


def _interpolate_at_rank(rank: str) -> Column:
    lower, upper = (
        f"min(if(_reached > {round_fn}({rank}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))")
