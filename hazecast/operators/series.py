"""Skew-tolerant ordered operations within groups (windows, row numbering, exact quantiles).

One city can hold a third of a table, and a plain window would send all of it to one task. Rows are
therefore counted per group first and routed to one of two implementations with identical results:

* `Series` handles the groups that fit in one task. They are shuffled once by key, and every later
  window, aggregation and join on that key reuses that partitioning.
* `SplitSeries` handles the hot keys. Their rows stay distributed over many tasks, and only small
  aggregates or a few overlapping rows are exchanged between partitions.

An operator is written once against `Series`, and `SeriesSet.apply` runs it on both implementations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    median,
    percentile,
    pmod,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from hazecast.operators.blocks import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    repartition_by_block,
    exact_quantiles,
    split_into_sorted_blocks,
)
from hazecast.operators.crowding import HotKeys, max_group_rows, shuffle_partitions
from hazecast.operators.versions import union_all
from hazecast.sources.workspace import cached, materialize

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]
Aggregate = Callable[[str], Column]

# Number of intermediate tasks that reduce a hot key's top-N candidates before the final single-task merge.
_LIMIT_FAN_IN = 100


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and totally ordered by `order`, where every group fits in one task."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def holding(self, df: DataFrame) -> Self:
        """Wrap a derived DataFrame with the same keys and order. It must not have more rows per group."""
        return replace(self, rows=df)

    def regrouped(
        self, df: DataFrame, *, within: Sequence[str] = (), order: Sequence[str]
    ) -> Self:
        """Wrap a derived DataFrame, appending `within` to the grouping keys and replacing the sort order."""
        return replace(self, rows=df, keys=(*self.keys, *within), order=tuple(order))

    def where(self, condition: Column | str) -> Self:
        return self.holding(self.rows.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return self.holding(self.rows.withColumns(dict(columns)))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_columns(
            {name: row_number().over(self._in_order()).cast("bigint")}
        )

    def in_pieces(self, name: str) -> Self:
        """Add a salt column that splits each group into buckets that fit in one task."""
        return self.with_columns({name: lit(0)})

    def first(self, limit: int, name: str) -> Series:
        """Keep the first `limit` rows (at most 1,000) of each group, numbered from 1."""
        return self._limited([asc(column) for column in self.order], limit, name)

    def last(self, limit: int, name: str) -> Series:
        """Keep the last `limit` rows (at most 1,000) of each group, numbered from 1 in reverse order."""
        return self._limited([desc(column) for column in self.order], limit, name)

    def with_neighbours(
        self, window_fn: WindowStep, *, before: int = 0, after: int = 0
    ) -> Self:
        """Apply window functions that read at most `before` preceding and `after` following rows."""
        return self.holding(window_fn(self.rows, self._in_order()))

    def with_previous(self, columns: Mapping[str, str]) -> Self:
        """Add the last non-null value among all preceding rows. `columns` maps output names to source columns."""
        return self.with_columns(_last_non_null_before(columns, self._in_order()))

    def with_running_sums(self, columns: Sequence[str]) -> Self:
        """Replace each column with its cumulative sum through the current row, or 0 if that is null."""
        return self._running(columns, F.sum, lambda *sums: sum(map(zeroifnull, sums)))

    def with_running_maxima(self, columns: Sequence[str]) -> Self:
        """Replace each column with its cumulative maximum through the current row."""
        return self._running(columns, F.max, lambda *maxima: array_max(array(*maxima)))

    def with_totals(self, aggregates: Mapping[str, Column]) -> Self:
        """Add group-level aggregates to every row."""
        group_window = Window.partitionBy(*self.keys)
        return self.with_columns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )

    def with_medians(self, values: Mapping[str, Column]) -> Self:
        """Add exact group-level medians to every row."""
        return self.with_totals({name: median(value) for name, value in values.items()})

    def summary(
        self,
        aggregates: Sequence[Column],
        values: Mapping[str, Column],
        probabilities: Sequence[float],
    ) -> DataFrame:
        """Return one row per group with the aggregates and an array of exact quantiles for each of `values`."""
        probability_array = lit(list(probabilities))
        quantiles = (
            percentile(value, probability_array).alias(name)
            for name, value in values.items()
        )
        return self.rows.groupBy(*self.keys).agg(*aggregates, *quantiles)

    def join(self, lookup: DataFrame, how: str = "left") -> Self:
        """Join a lookup table that has a small, fixed number of rows per group."""
        return self.holding(self.rows.join(lookup, list(self.keys), how))

    def _in_order(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _running(
        self,
        columns: Sequence[str],
        aggregate: Aggregate,
        combine: Callable[..., Column],
    ) -> Self:
        running_window = self._in_order().rowsBetween(Window.unboundedPreceding, 0)
        return self.with_columns(
            {name: combine(aggregate(name).over(running_window)) for name in columns}
        )

    def _limited(self, order: list[Column], limit: int, name: str) -> Series:
        rank = row_number().over(Window.partitionBy(*self.keys).orderBy(*order))
        return Series(
            self.rows.withColumn(name, rank).where(col(name) <= limit),
            self.keys,
            self.order,
        )


@dataclass(frozen=True)
class SplitSeries(Series):
    """A `Series` for groups of any size. No method shuffles a whole group into one task.

    `named` is a predicate matching these groups, set when `HotKeys` lists them all. The number of
    groups is then bounded, and only then are per-group tables broadcast.
    """

    named: Column | None = None

    def in_pieces(self, name: str) -> Self:
        return self.with_columns(
            {
                name: pmod(
                    F.hash(*self.order), lit(shuffle_partitions(self.rows.sparkSession))
                )
            }
        )

    def numbered(self, name: str) -> Self:
        blocks = self._blocks()
        block_stats = blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            count("*").alias("_size"), F.max(POSITION_COLUMN).alias("_end")
        )
        offset = F.sum("_size").over(self._across_blocks()) - col("_end")
        df = self._join_blocks(blocks, block_stats, {"_shift": offset})
        return self.holding(
            df.withColumn(name, col(POSITION_COLUMN) + col("_shift")).drop(
                BLOCK_COLUMN, POSITION_COLUMN, "_shift"
            )
        )

    def with_neighbours(
        self, window_fn: WindowStep, *, before: int = 0, after: int = 0
    ) -> Self:
        """Apply `window_fn` to chunks that overlap by the window frame. Small chunks balance the load across tasks."""
        chunk_size = max(max_group_rows(self.rows.sparkSession) // 10, before, after, 1)
        chunk_ids = expr(
            f"sequence((_position - {after}) DIV {chunk_size}, (_position + {before}) DIV {chunk_size})"
        )
        chunks = self.numbered("_position").rows.withColumn(
            "_chunk", explode(chunk_ids)
        )
        df = window_fn(chunks, self._in_order("_chunk")).where(
            f"_chunk = _position DIV {chunk_size}"
        )
        return self.holding(df.drop("_position", "_chunk"))

    def with_previous(self, columns: Mapping[str, str]) -> Self:
        """Add the previous non-null value within the row's block, falling back to earlier blocks."""
        blocks = self._blocks()
        last_value_exprs = (
            expr(f"max_by({c}, if({c} IS NULL, NULL, {POSITION_COLUMN})) AS {c}")
            for c in columns.values()
        )
        block_last_values = blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *last_value_exprs
        )
        carried = _last_non_null_before(
            {f"_carried_{name}": source for name, source in columns.items()},
            self._across_blocks(),
        )
        within_block = _last_non_null_before(columns, self._in_order(BLOCK_COLUMN))
        previous_values = {
            name: coalesce(value, f"_carried_{name}")
            for name, value in within_block.items()
        }
        df = repartition_by_block(
            self._join_blocks(blocks, block_last_values, carried)
        ).withColumns(previous_values)
        return self.holding(df.drop(BLOCK_COLUMN, POSITION_COLUMN, *carried))

    def with_totals(self, aggregates: Mapping[str, Column]) -> Self:
        totals = self.rows.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return self.join(materialize(totals, "group-totals"))

    def with_medians(self, values: Mapping[str, Column]) -> Self:
        medians = exact_quantiles(self.rows, self.keys, values, [0.5])
        medians = medians.selectExpr(
            *self.keys, *(f"{name}[0] AS {name}" for name in values)
        )
        return self.join(materialize(medians, "group-medians"))

    def summary(
        self,
        aggregates: Sequence[Column],
        values: Mapping[str, Column],
        probabilities: Sequence[float],
    ) -> DataFrame:
        quantiles = exact_quantiles(self.rows, self.keys, values, probabilities)
        return (
            self.rows.groupBy(*self.keys)
            .agg(*aggregates)
            .join(quantiles, list(self.keys), "left")
        )

    def join(self, lookup: DataFrame, how: str = "left") -> Self:
        return super().join(
            lookup if self.named is None else broadcast(lookup.where(self.named)), how
        )

    def _running(
        self,
        columns: Sequence[str],
        aggregate: Aggregate,
        combine: Callable[..., Column],
    ) -> Self:
        """Combine the running aggregate within the row's block with the aggregate of all preceding blocks."""
        blocks = self._blocks()
        block_totals = blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(aggregate(name).alias(name) for name in columns)
        )
        preceding_window = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carried = {
            f"_carried_{name}": aggregate(name).over(preceding_window)
            for name in columns
        }
        running_window = self._in_order(BLOCK_COLUMN).rowsBetween(
            Window.unboundedPreceding, 0
        )
        running_values = {
            name: combine(aggregate(name).over(running_window), col(f"_carried_{name}"))
            for name in columns
        }
        df = repartition_by_block(
            self._join_blocks(blocks, block_totals, carried)
        ).withColumns(running_values)
        return self.holding(df.drop(BLOCK_COLUMN, POSITION_COLUMN, *carried))

    def _limited(self, order: list[Column], limit: int, name: str) -> Series:
        """Take the top N rows per group: each task applies the limit before the shuffle, then two stages merge them."""
        salt = spark_partition_id() % _LIMIT_FAN_IN
        salted = Series(
            self.rows.withColumn("_share", salt), (*self.keys, "_share"), self.order
        )
        candidates = salted._limited(order, limit, name).rows.drop("_share", name)
        return Series(candidates, self.keys, self.order)._limited(order, limit, name)

    def _blocks(self) -> DataFrame:
        return split_into_sorted_blocks(self.rows, [*self.keys, *self.order])

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _join_blocks(
        self, blocks: DataFrame, block_stats: DataFrame, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Join per-block values onto each row. The lookup has at most (groups + shuffle partitions) rows."""
        lookup = block_stats.select(
            *self.keys,
            BLOCK_COLUMN,
            *(value.alias(name) for name, value in columns.items()),
        )
        return blocks.join(
            lookup if self.named is None else broadcast(lookup),
            [*self.keys, BLOCK_COLUMN],
        )


def _last_non_null_before(
    columns: Mapping[str, str], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.last(source, ignorenulls=True).over(preceding_window)
        for name, source in columns.items()
    }


@dataclass(frozen=True)
class SeriesSet:
    """All groups of a table, each routed to `Series` or `SplitSeries` according to its size."""

    parts: tuple[Series, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
        tasks: int | None = None,
    ) -> SeriesSet:
        """Route groups by size. Pass `hot_keys` if available from a table that is cheaper to scan and no smaller.

        Non-skewed groups are shuffled into `tasks` partitions. By default, their size in bytes determines the count.
        """
        keys, order = tuple(keys), tuple(order)
        hot_keys = hot_keys or HotKeys.of(df, keys)
        repartition_args = (tasks, *keys) if tasks else keys
        if not hot_keys.crowded:
            return cls((Series(df.repartition(*repartition_args), keys, order),))
        hot_series = SplitSeries(
            df.where(hot_keys.is_crowded()), keys, order, named=hot_keys.is_crowded()
        )
        remaining_rows = df.where(hot_keys.is_ordinary())
        if hot_keys.complete:
            return cls(
                (
                    Series(remaining_rows.repartition(*repartition_args), keys, order),
                    hot_series,
                )
            )
        return cls((SplitSeries(remaining_rows, keys, order), hot_series))

    def map(self, transform: Callable[..., Series], *args, **kwargs) -> SeriesSet:
        return SeriesSet(tuple(transform(part, *args, **kwargs) for part in self.parts))

    def apply(self, operator: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
        """Run an operator on every part and union the results."""
        return union_all(operator(part, *args, **kwargs) for part in self.parts)

    @contextmanager
    def shared(self) -> Iterator[SeriesSet]:
        """Cache the rows for reuse by several operators. Non-skewed groups keep their partitioning."""
        with ExitStack() as stack:
            yield self.map(
                lambda part: part.holding(stack.enter_context(cached(part.rows)))
            )

    @property
    def rows(self) -> DataFrame:
        return union_all(part.rows for part in self.parts)
