"""Merge partial updates into feature rows.

An update sets a subset of columns, possibly to null, and leaves the rest unchanged. The subset is encoded in `mask`,
a bitmask with one bit per value column. Updates to a key are ordered by `fetched_at`, then `update_id`.
They are first collapsed into one change per key, which is then applied to the stored row.
Versions are timestamped with their latest fetch time, never the system clock.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    bit_or,
    col,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from hazecast.functions.clock import utc_date
from hazecast.operators.crowding import sort_task_count
from hazecast.operators.history import current_rows
from hazecast.operators.series import Series, SeriesSet
from hazecast.operators.versions import prefilter_by_keys
from hazecast.schemas import PARTITION_COLUMN, STORE_KEY, VALUE_COLUMNS

UPDATE_ORDER = ("fetched_at", "update_id")

# Lineage of a row's values: at most one write per column, and usually one or two in total.
WRITES_TYPE = "ARRAY<STRUCT<fetched_at TIMESTAMP, update_id BIGINT, mask INT>>"

# Approximate size of an update with per-column write metadata, as a multiple of a feature row.
_FOLDED_WIDTH = 3
# The same ratio for a replayed update, where each value is wrapped in a struct.
_REPLAYED_WIDTH = 2


def _column_mask(columns: Iterable[str]) -> int:
    return sum(1 << VALUE_COLUMNS.index(name) for name in columns)


def _sets_column_sql(name: str) -> str:
    return f"mask & {_column_mask([name])} != 0"


def _with_mask(updates: DataFrame) -> DataFrame:
    """Build `mask` from the column names in `supplied`, ignoring duplicates and names that are not value columns."""

    def set_bit(mask: Column, name: Column) -> Column:
        position = array_position(lit(list(VALUE_COLUMNS)), name)
        return when(
            position > 0, mask.bitwiseOR(F.pow(2, position - 1).cast("int"))
        ).otherwise(mask)

    return updates.withColumn("mask", aggregate("supplied", lit(0), set_bit))


def _merge_by_key(
    updates: DataFrame,
    column_groups: Sequence[Sequence[str]],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key into each column's latest value (`new_<column>`), plus `mask`, `new_writes` and `last_update`.

    Columns in a group are always set together. Every aggregate is a max or bitwise OR, so it combines map-side
    and is unaffected by duplicates or arrival order. The `precedence` columns take priority over `UPDATE_ORDER`.
    """
    order = [*precedence, *UPDATE_ORDER]
    groups = {f"group_{i}": names for i, names in enumerate(column_groups)}
    latest_per_group = (
        expr(
            f"max(if({_sets_column_sql(names[0])}, struct({', '.join([*order, 'mask', *names])}), NULL)) AS {group}"
        )
        for group, names in groups.items()
    )
    # The key determines the date. Grouping by both avoids a shuffle if rows are already partitioned by city and date.
    aggregated = updates.groupBy(
        *STORE_KEY, *([PARTITION_COLUMN] if PARTITION_COLUMN in updates.columns else [])
    ).agg(
        F.max(struct(*order)).alias("last_update"),
        bit_or("mask").alias("mask"),
        *latest_per_group,
    )
    writes = ", ".join(
        f"struct({group}.fetched_at, {group}.update_id, {group}.mask)"
        for group in groups
    )
    return aggregated.selectExpr(
        *STORE_KEY,
        "last_update",
        "mask",
        f"filter(array_distinct(array({writes})), write -> write.mask IS NOT NULL) AS new_writes",
        *(
            f"{group}.{name} AS new_{name}"
            for group, names in groups.items()
            for name in names
        ),
    )


def collapse_updates(updates: DataFrame) -> DataFrame:
    """Collapse partial updates into one change per key. Each update lists the columns it sets in `supplied`.

    A partial aggregate is several times wider than a raw update, and most keys have only one update. Large inputs
    are therefore shuffled before aggregation, except for hot keys.
    """
    masked = _with_mask(updates).drop(PARTITION_COLUMN)
    column_groups = [[name] for name in VALUE_COLUMNS]
    if n_tasks := sort_task_count(
        updates.sparkSession, _FOLDED_WIDTH * updates.count()
    ):
        return SeriesSet.of(masked, STORE_KEY, UPDATE_ORDER, tasks=n_tasks).apply(
            lambda keys: _merge_by_key(keys.rows, column_groups)
        )
    return _merge_by_key(masked, column_groups)


def collapse_payload_rows(rows: DataFrame, precedence: Sequence[str] = ()) -> DataFrame:
    """Collapse decoded payload rows into one change per key. Each row sets all the value columns it has.

    Columnar payloads do not include the 1-5 index, so they leave the stored `aqi` unchanged.
    """
    common_columns = [
        name for name in VALUE_COLUMNS if name in rows.columns and name != "aqi"
    ]
    updates = rows.withColumns(
        {"update_id": col("payload_id"), "mask": lit(_column_mask(common_columns))}
    )
    if "aqi" not in rows.columns:
        return _merge_by_key(updates, [common_columns], precedence)
    mask_with_aqi = expr(f"if(shape = 'record', mask | {_column_mask(['aqi'])}, mask)")
    return _merge_by_key(
        updates.withColumn("mask", mask_with_aqi), [common_columns, ["aqi"]], precedence
    )


def _outcome(is_new: str, is_changed: str) -> Column:
    return expr(
        f"CASE WHEN {is_new} THEN 'inserted' WHEN {is_changed} THEN 'changed' ELSE 'unchanged' END"
    )


def _apply_changes(joined: DataFrame) -> DataFrame:
    """Update the columns selected by `mask` and add `outcome`."""
    names = [name for name in VALUE_COLUMNS if f"new_{name}" in joined.columns]
    is_changed = " OR ".join(
        f"({_sets_column_sql(name)} AND NOT new_{name} <=> {name})" for name in names
    )
    values = {
        name: expr(f"if({_sets_column_sql(name)}, new_{name}, {name})")
        for name in names
    }
    return joined.withColumns(
        {"outcome": _outcome("written_at IS NULL", is_changed), **values}
    )


def _as_versions(changed: DataFrame, load_name: str, update_id: Column) -> DataFrame:
    """Build versions that sort after those they replace: `written_at` never decreases and `new_row_id` is greater."""
    return changed.select(
        *STORE_KEY,
        greatest("written_at", "last_update.fetched_at").alias("written_at"),
        col("new_row_id").alias("row_id"),
        lit(load_name).alias("load_name"),
        update_id.alias("update_id"),
        "outcome",
        "writes",
        *VALUE_COLUMNS,
    )


def _join_stored_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Left join changes to stored rows. A null `writes` defaults to a single write of all columns."""
    full_row_write = f"struct(written_at AS fetched_at, bigint(NULL) AS update_id, {_column_mask(VALUE_COLUMNS)} AS mask)"
    joined = changes.join(stored, list(STORE_KEY), "left")
    return joined.withColumn(
        "writes", expr(f"coalesce(writes, array({full_row_write}))")
    )


def overwrite(stored: DataFrame, changes: DataFrame, load_name: str) -> DataFrame:
    """Return the row versions produced by upserting changes, even over newer stored values.

    `outcome` is `inserted`, `changed` or `unchanged`. Rows that this load already wrote and that are
    still unchanged get no new version. Each row tracks the lineage of its values in `writes`,
    which is used to resolve conflicts with later revisions.
    """
    merged = _apply_changes(_join_stored_rows(stored, changes))
    already_written = col("load_name").eqNullSafe(load_name) & expr(
        "update_id <=> last_update.update_id"
    )
    changed = merged.where(~already_written | (col("outcome") != "unchanged"))
    remaining_writes = "transform(writes, write -> struct(write.fetched_at, write.update_id, write.mask & ~mask AS mask))"
    writes = expr(
        f"concat(filter(CAST({remaining_writes} AS {WRITES_TYPE}), write -> write.mask != 0), new_writes)"
    )
    return _as_versions(
        changed.withColumn("writes", writes), load_name, col("last_update.update_id")
    )


def _uncontested_column_mask(write: str, rivals: str, comparison_op: str) -> str:
    """Return SQL for the mask of `write`, minus bits set by any `rivals` that supersede it under `comparison_op`."""
    return f"({write}.mask & ~aggregate({rivals}, 0, (lost, rival) -> lost | if(rival {comparison_op} {write}, rival.mask, 0)))"


def revise(
    stored: DataFrame, changes: DataFrame, load_name: str, *, over_adopted: bool = False
) -> DataFrame:
    """Upsert like `overwrite`, but with last-write-wins per column, so changes can arrive out of order.

    Adopted (imported) values use their row's `written_at` as their write time, and updates win ties.
    With `over_adopted`, updates always take precedence over adopted values.
    """
    joined = _join_stored_rows(stored, changes)
    if over_adopted:
        joined = joined.withColumn(
            "writes", expr("filter(writes, write -> write.update_id IS NOT NULL)")
        )

    all_writes = "array_union(writes, new_writes)"
    resolved_columns = {
        "mask": expr(
            f"aggregate(new_writes, 0, (won, write) -> won | {_uncontested_column_mask('write', 'writes', '>=')})"
        ),
        "writes": expr(
            f"filter({all_writes}, write -> {_uncontested_column_mask('write', all_writes, '>')} != 0)"
        ),
    }
    changed = joined.withColumns(resolved_columns).where(
        "written_at IS NULL OR last_update.fetched_at > written_at OR mask != 0"
    )
    return _as_versions(
        _apply_changes(changed), load_name, array_max("writes")["update_id"]
    )


def count_payload_outcomes(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Count row outcomes per payload, as if payloads were merged sequentially in id order.

    A row is `outdated` if its hour was already written by a later fetch, and `inserted` if that hour is new.
    """
    incoming = rows.selectExpr(
        *STORE_KEY,
        "payload_id",
        "fetched_at",
        "fetched_at AS newest",
        "~payload_id AS first",
    )
    last_fetch = (
        "array_max(filter(writes, write -> write.update_id IS NOT NULL)).fetched_at"
    )
    existing = stored.selectExpr(
        *STORE_KEY, "written_at", f"{last_fetch} AS last_fetch"
    )
    series = SeriesSet.of(incoming, STORE_KEY, ["payload_id"])
    joined = series.map(
        lambda part: part.with_running_maxima(["newest", "first"]).join(existing)
    ).rows
    outcome = """CASE WHEN greatest(newest, last_fetch) > fetched_at THEN 'outdated'
                      WHEN written_at IS NULL AND payload_id = ~first THEN 'inserted' ELSE 'overwritten' END"""
    outcomes = joined.withColumn("outcome", expr(outcome)).groupBy("payload_id")
    return outcomes.agg(*count_outcomes("inserted", "overwritten", "outdated"))


def count_outcomes(*outcomes: str) -> list[Column]:
    return [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in outcomes
    ]


def _replay_updates(keys: Series, stored: DataFrame) -> DataFrame:
    """Classify each update by comparing the columns it sets to their previous writes, falling back to stored values."""
    value_structs = (
        f"if({_sets_column_sql(name)}, struct({name} AS value), NULL) AS new_{name}"
        for name in VALUE_COLUMNS
    )
    deduplicated = keys.rows.dropDuplicates([*STORE_KEY, *UPDATE_ORDER])
    writes = keys.holding(
        deduplicated.selectExpr("load_id", *STORE_KEY, *UPDATE_ORDER, *value_structs)
    )

    previous_columns = {f"earlier_{name}": f"new_{name}" for name in VALUE_COLUMNS}
    rows = (
        writes.with_previous({"earlier_update": "update_id", **previous_columns})
        .join(stored)
        .rows
    )
    previous_values = {
        name: f"if(earlier_{name} IS NULL, {name}, earlier_{name}.value)"
        for name in VALUE_COLUMNS
    }
    change_conditions = (
        f"(new_{name} IS NOT NULL AND NOT new_{name}.value <=> {value})"
        for name, value in previous_values.items()
    )
    outcome = _outcome(
        "written_at IS NULL AND earlier_update IS NULL", " OR ".join(change_conditions)
    )
    return rows.select("load_id", *STORE_KEY, outcome.alias("outcome"))


def _prefilter_to_updated_keys(
    store: DataFrame, updates: DataFrame, n_updates: int
) -> DataFrame:
    """Prefilter the store to versions of the updated keys. The result may include false positives.

    A filter over many millions of keys has a high false positive rate. There are far fewer dates, so filter by those first.
    """
    day = utc_date(col("ts"))
    updated_days = updates.select("city", day.alias(PARTITION_COLUMN)).distinct()
    date_filtered = prefilter_by_keys(
        store.withColumn(PARTITION_COLUMN, day), updated_days, updated_days.count()
    ).drop(PARTITION_COLUMN)
    return prefilter_by_keys(date_filtered, updates.select(*STORE_KEY), n_updates)


def summarize_loads(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize outcomes per load and city, as if the updates were applied sequentially."""
    n_updates = updates.count()
    n_tasks = sort_task_count(updates.sparkSession, _REPLAYED_WIDTH * n_updates)
    series = SeriesSet.of(
        _with_mask(updates).drop("supplied"), STORE_KEY, UPDATE_ORDER, tasks=n_tasks
    )
    candidate_versions = _prefilter_to_updated_keys(store, updates, n_updates)
    if n_tasks:
        candidate_versions = candidate_versions.repartition(n_tasks, *STORE_KEY)
    stored = current_rows(candidate_versions).select(
        *STORE_KEY, "written_at", *VALUE_COLUMNS
    )
    return (
        series.apply(_replay_updates, stored)
        .groupBy("load_id", "city")
        .agg(
            *count_outcomes("inserted", "changed", "unchanged"),
            count_if(col("outcome") != "unchanged").alias("n_written"),
            utc_date(F.min("ts")).alias("first_date"),
            utc_date(F.max("ts")).alias("last_date"),
        )
    )
