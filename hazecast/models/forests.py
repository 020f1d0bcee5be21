"""Random forests per city and horizon. There are many thousands, and Spark ML fits only one model at a time.

Features are binned at their group's exact quantiles, and bootstrap weights are derived from each row's key. A group
that fits in memory is trained in one task, or in a few that divide its trees. Oversized groups are trained together,
one level per job: tasks reduce blocks of rows to histograms, which are summed per tree. Both paths give identical trees.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from hazecast.models.packed_forest import pack, predict, to_float32
from hazecast.models.shipping import register_pickle_by_value
from hazecast.models.tree_math import (
    LABEL_STEPS,
    NODE,
    Binned,
    grow_level,
    grow_full_trees,
    histogram,
    root,
)
from hazecast.operators.blocks import exact_quantiles
from hazecast.operators.crowding import max_group_rows, shuffle_partitions
from hazecast.schemas import FALLBACK_FEATURES, STORE_KEY
from hazecast.settings import SEED
from hazecast.sources.workspace import Writer, intermediate_tables, materialize

register_pickle_by_value(__name__)

# A forest is stored as a few rows, each with a subset of its trees and their squared error reduction per feature.
PARTS_SCHEMA = "forest BINARY, gains ARRAY<DOUBLE>"
FORESTS_SCHEMA = f"city STRING, horizon INT, {PARTS_SCHEMA}"

_MAX_PARTS = 8
_ROWS_PER_PART = 2500
# Binned rows are compact enough for a task to hold this many chunks of `max_group_rows` rows.
_CHUNKS_PER_BLOCK = 10


@dataclass(frozen=True)
class Forest:
    """Random forest settings. Trees are bootstrapped, minimize squared error and consider every feature at each split."""

    trees: int = 100
    depth: int = 10
    bins: int = 32
    seed: int = SEED

    def __post_init__(self):
        if self.trees < 1 or not 1 <= self.depth <= 30 or not 2 <= self.bins <= 256:
            raise ValueError(
                "A forest needs a tree, a depth of 1 to 30, and 2 to 256 bins."
            )

    @property
    def fractions(self) -> list[float]:
        return [step / self.bins for step in range(1, self.bins)]


@dataclass(frozen=True)
class _Grid:
    """Per-feature bin thresholds and the label range for one group."""

    thresholds: np.ndarray
    least: float
    greatest: float

    @classmethod
    def of_rows(
        cls, x: np.ndarray, labels: np.ndarray, fractions: Sequence[float]
    ) -> "_Grid":
        """Build the grid from in-memory rows, using the same interpolation as `exact_quantiles`."""
        sorted_values = np.sort(x.T, axis=1)
        ranks = np.array(fractions) * (len(x) - 1)
        lower, upper = (
            sorted_values[:, round_fn(ranks).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        return cls(
            to_float32(lower + (upper - lower) * (ranks - np.floor(ranks))),
            labels.min(),
            labels.max(),
        )

    @classmethod
    def of_summary(cls, summary: dict) -> "_Grid":
        return cls(
            to_float32(np.array(summary["quantiles"])),
            summary["least"],
            summary["greatest"],
        )

    def binned(self, x: np.ndarray, table: pa.Table) -> Binned:
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, to_float32(x.T))
        ]
        # Halve before subtracting so that the widest label range does not overflow.
        scaled_labels = (table["label"].to_numpy() / 2 - self.least / 2) / (
            self.greatest / 2 - self.least / 2 or 1
        )
        return Binned(
            np.array(bins, np.uint8),
            np.rint(scaled_labels * LABEL_STEPS),
            table["hash"].to_numpy().view(np.uint64),
        )

    def part(self, group: pa.ChunkedArray, nodes: np.ndarray, n_trees: int) -> pa.Table:
        gains = np.bincount(
            nodes["feature"].clip(min=0), nodes["gain"], len(self.thresholds)
        )
        packed = pack(nodes, n_trees, self.thresholds, self.least, self.greatest)
        return pa.table({"group": group[:1], "forest": [packed], "gains": [gains]})


def _feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [table[name].fill_null(0).to_numpy().astype(np.float64) for name in features]
    )


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count, so that AQE does not coalesce small but CPU-bound partitions."""
    spark = df.sparkSession
    return df.repartition(
        max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions(spark)), *keys
    )


def _schema_with_group(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["group"], *StructType.fromDDL(columns_ddl)])


def fit_forests(
    train: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    group_size: Column,
    forest: Forest = Forest(),
) -> DataFrame:
    """Fit a forest per group and return the `keys` and `PARTS_SCHEMA` columns.

    `group_size` is the group's row count, or an upper bound on it. Rows need a `label`, a city and a timestamp.
    The input is scanned more than once, so it should be materialized.
    """
    df = train.select(
        struct(*keys).alias("group"),
        group_size.alias("size"),
        xxhash64(lit(forest.seed), *STORE_KEY).alias("hash"),
        "label",
        *features,
    )
    fits_in_task = col("size") <= max_group_rows(train.sparkSession)
    parts_df = _fit_in_tasks(df.where(fits_in_task), features, forest)
    oversized_df = df.where(~fits_in_task)
    if not oversized_df.isEmpty():
        with intermediate_tables("tree-levels") as write_table:
            parts_df = parts_df.unionByName(
                materialize(
                    _fit_by_levels(oversized_df, features, forest, write_table),
                    "forests",
                )
            )
    return parts_df.select("group.*", "forest", "gains")


def _fit_in_tasks(df: DataFrame, features: Sequence[str], forest: Forest) -> DataFrame:
    def fit_part(table: pa.Table) -> pa.Table:
        x = _feature_matrix(table, features)
        trees = np.arange(
            table["part"][0].as_py(), forest.trees, table["n_parts"][0].as_py()
        )
        grid = _Grid.of_rows(x, table["label"].to_numpy(), forest.fractions)
        return grid.part(
            table["group"],
            grow_full_trees(grid.binned(x, table), trees, forest.trees, forest.depth),
            len(trees),
        )

    n_parts = F.least(
        ceil(col("size") / _ROWS_PER_PART), lit(min(_MAX_PARTS, forest.trees))
    )
    parts_df = df.withColumn("n_parts", n_parts).withColumn(
        "part", expr("explode(sequence(0, n_parts - 1))")
    )
    return (
        _repartition_for_compute(parts_df, "group", "part")
        .groupBy("group", "part")
        .applyInArrow(fit_part, _schema_with_group(df, PARTS_SCHEMA))
    )


def _fit_by_levels(
    df: DataFrame, features: Sequence[str], forest: Forest, write_table: Writer
) -> DataFrame:
    quantiles_df = exact_quantiles(
        df, ["group"], {name: col(name) for name in features}, forest.fractions
    )
    df = df.withColumn("n_pieces", ceil(col("size") / max_group_rows(df.sparkSession)))
    label_ranges_df = df.groupBy("group", "n_pieces").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    summaries_df = write_table(
        label_ranges_df.join(
            quantiles_df.select("group", array(*features).alias("quantiles")), "group"
        )
    )
    blocks_df = write_table(_build_binned_blocks(df, summaries_df, features))

    # Groups with few blocks also split their trees across tasks to increase parallelism.
    n_tree_subsets = f"ceil({_MAX_PARTS} / ceil(n_pieces / {_CHUNKS_PER_BLOCK}))"
    trees = summaries_df.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    )
    trees = trees.selectExpr(
        "group", "tree", f"tree % {n_tree_subsets} AS share", "binary(NULL) AS nodes"
    )
    for level in range(forest.depth):
        trees = write_table(
            _grow_next_level(trees, blocks_df, level, len(features), forest)
        )

    def pack_part(table: pa.Table, summary: pa.Table) -> pa.Table:
        nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), NODE)
        return _Grid.of_summary(summary.to_pylist()[0]).part(
            table["group"], nodes, len(table)
        )

    return (
        trees.groupBy("group")
        .cogroup(summaries_df.groupBy("group"))
        .applyInArrow(pack_part, _schema_with_group(trees, PARTS_SCHEMA))
    )


def _build_binned_blocks(
    df: DataFrame, summaries_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per block of a group's binned data. Binning runs on smaller chunks, since raw rows are much larger."""

    def bin_chunk(table: pa.Table, summary: pa.Table) -> pa.Table:
        binned = _Grid.of_summary(summary.to_pylist()[0]).binned(
            _feature_matrix(table, features), table
        )
        packed = pa.record_batch(
            {name: [values.tobytes()] for name, values in binned._asdict().items()}
        )
        return pa.table(
            {
                "group": summary["group"],
                "piece": summary["piece"],
                "binned": packed.to_struct_array(),
            }
        )

    rows_by_chunk = df.withColumn("piece", pmod("hash", "n_pieces")).groupBy(
        "group", "piece"
    )
    grids_df = summaries_df.withColumn(
        "piece", expr("explode(sequence(0L, n_pieces - 1))")
    )
    schema = _schema_with_group(
        summaries_df,
        "piece BIGINT, binned STRUCT<bins BINARY, labels BINARY, hashes BINARY>",
    )
    chunks_df = rows_by_chunk.cogroup(grids_df.groupBy("group", "piece")).applyInArrow(
        bin_chunk, schema
    )
    block_id = expr(f"piece DIV {_CHUNKS_PER_BLOCK}").alias("block")
    return chunks_df.groupBy("group", block_id).agg(
        collect_list("binned").alias("pieces")
    )


def _unpack_binned_chunks(chunks: list[dict], n_features: int) -> Binned:
    labels, hashes = (
        b"".join(chunk[name] for chunk in chunks) for name in ("labels", "hashes")
    )
    bins = [
        np.frombuffer(chunk["bins"], np.uint8).reshape(n_features, -1)
        for chunk in chunks
    ]
    return Binned(
        np.hstack(bins), np.frombuffer(labels), np.frombuffer(hashes, np.uint64)
    )


def _grow_next_level(
    trees: DataFrame, blocks_df: DataFrame, level: int, n_features: int, forest: Forest
) -> DataFrame:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for work_item in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            rows = _unpack_binned_chunks(work_item["pieces"][0].as_py(), n_features)
            for tree_state in work_item["trees"][0].as_py():
                nodes = (
                    tree_state["nodes"]
                    or root(tree_state["tree"], forest.trees).tobytes()
                )
                sums = histogram(
                    rows,
                    tree_state["tree"],
                    np.frombuffer(nodes, NODE),
                    level,
                    forest.bins,
                )
                keys = {
                    "group": work_item["group"],
                    "tree": pa.array([tree_state["tree"]], pa.int32()),
                    "share": work_item["share"],
                }
                yield pa.record_batch(
                    {**keys, "nodes": [nodes], "sums": [sums.tobytes()]}
                )

    def grow_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums = sum(
                (np.frombuffer(block_sums.as_buffer()) for block_sums in batch["sums"]),
                sums,
            )
        nodes = grow_level(
            np.frombuffer(batch["nodes"][0].as_py(), NODE), sums, level, forest.bins
        )
        yield batch.select(["group", "tree", "share"]).slice(0, 1).append_column(
            "nodes", [nodes.tobytes()]
        )

    tree_subsets_df = trees.groupBy("group", "share").agg(
        collect_list(struct("tree", "nodes")).alias("trees")
    )
    # Include the block in the join key so that a group's blocks are not all shuffled to one task.
    work_items_df = tree_subsets_df.join(
        blocks_df.select("group", "block"), "group"
    ).join(blocks_df, ["group", "block"])
    columns_ddl = "tree INT, share BIGINT, nodes BINARY"
    histograms_df = _repartition_for_compute(
        work_items_df, "group", "block", "share"
    ).mapInArrow(
        compute_histograms, _schema_with_group(trees, f"{columns_ddl}, sums BINARY")
    )
    return histograms_df.groupBy("group", "tree").applyInArrow(
        grow_tree, _schema_with_group(trees, columns_ddl)
    )


def with_forest_prediction(
    df: DataFrame, forests_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `prediction` using the forest for each row's key, or null if there is none. Each key's rows must fit in one task.

    Cogrouping shuffles each forest once, whereas a join would copy it to every matching row.
    """
    schema = StructType(
        [*df.schema.fields, StructField("prediction", DoubleType())]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def score_group(group: pa.Table, parts: pa.Table) -> pa.Table:
        predictions = [None] * group.num_rows
        if group.num_rows and parts.num_rows:
            predictions = predict(
                parts["forest"].to_pylist(), _feature_matrix(group, FALLBACK_FEATURES)
            )
        return group.append_column(
            "prediction", pa.array(predictions, pa.float64())
        ).cast(arrow_schema)

    return (
        df.groupBy(*keys)
        .cogroup(forests_df.select(*keys, "forest").groupBy(*keys))
        .applyInArrow(score_group, schema)
    )
