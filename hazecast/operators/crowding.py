"""Hot key detection, partition sizing and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

GROUP_ROWS_SETTING = "spark.hazecast.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Maximum number of hot keys inlined in a query plan. Any other key holds under 0.1% of all rows.
MAX_NAMED_KEYS = 1000

# Sorting this many feature rows takes about 100 MB.
MAX_SORTED_ROWS = 300_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count_for(rows: DataFrame) -> int:
    """Return a task count that limits each task to about `max_group_rows` rows, for memory-intensive operations."""
    spark = rows.sparkSession
    return max(
        math.ceil(rows.count() / max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )


def sort_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count needed to sort `n_rows` without spilling, or None if Spark's default is enough.

    Spark never exceeds the session's shuffle partition count, and coalesces even those partitions by compressed size.
    """
    tasks = math.ceil(n_rows / MAX_SORTED_ROWS)
    return (
        tasks
        if tasks > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions, or let Spark choose the count from the data size if unset."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _key_expression(keys: Sequence[str]) -> Column:
    """Hash composite keys, leaving a single key as is for predicate pushdown. Collisions only affect performance."""
    return col(keys[0]) if len(keys) == 1 else xxhash64(*keys)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys that exceed `max_group_rows`. `complete` is False if the list was truncated."""

    keys: tuple[str, ...]
    crowded: tuple
    complete: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], weight: int = 1) -> HotKeys:
        """Detect hot keys, counting each row `weight` times. Reads only the key columns and aggregates map-side."""
        counts = (
            rows.groupBy(_key_expression(keys).alias("key"))
            .count()
            .where("key IS NOT NULL")
        )
        oversized = counts.where(
            col("count") * weight > max_group_rows(rows.sparkSession)
        )
        top_keys = [
            row.key
            for row in oversized.orderBy(desc("count"), "key").take(MAX_NAMED_KEYS + 1)
        ]
        return cls(
            tuple(keys),
            tuple(top_keys[:MAX_NAMED_KEYS]),
            len(top_keys) <= MAX_NAMED_KEYS,
        )

    def is_crowded(self) -> Column:
        return (
            _key_expression(self.keys).isin(*self.crowded)
            if self.crowded
            else lit(False)
        )

    def is_ordinary(self) -> Column:
        return ~self.is_crowded() | _key_expression(self.keys).isNull()

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        salt_columns: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Perform an inner or left join, salting only the hot keys with a hash of `salt_columns`."""
        if not self.crowded:
            return rows.join(lookup, list(on), how)
        n_salts = when(
            self.is_crowded(), 4 * shuffle_partitions(rows.sparkSession)
        ).otherwise(1)
        salted = rows.withColumn("_salt", pmod(F.hash(*salt_columns), n_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
