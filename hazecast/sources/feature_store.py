"""The writable feature store: hourly rows keyed by city and timestamp, partitioned by UTC date."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from hazecast import schemas
from hazecast.functions.clock import utc_date
from hazecast.operators import merging
from hazecast.schemas import PARTITION_COLUMN
from hazecast.sources import filesystem
from hazecast.sources.versioned_table import VersionedTable
from hazecast.sources.workspace import materialized

log = logging.getLogger(__name__)

# In addition to the features, each version records the load and the update that wrote it.
SCHEMA = f"{schemas.FEATURE_STORE}, load_name STRING, update_id BIGINT, writes {merging.WRITES_TYPE}, {PARTITION_COLUMN} DATE"

# `monotonically_increasing_id` starts each partition's IDs at a multiple of this value.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class MergeReport:
    """Counts of the keys in a merge by outcome, and the UTC date range they cover."""

    n_inserted: int = 0
    n_changed: int = 0
    n_unchanged: int = 0
    first_date: date | None = None
    last_date: date | None = None

    @property
    def n_written(self) -> int:
        return self.n_inserted + self.n_changed


def _with_utc_date(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, utc_date(col("ts")))


def _merge_report_aggregates() -> tuple[Column, Column]:
    return count("*").alias("n_keys"), collect_set(utc_date(col("ts"))).alias("days")


class FeatureStore(VersionedTable):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, SCHEMA, schemas.STORE_KEY, schemas.STORE_VERSION, by_day=True
        )
        # Holds an empty marker file named after each high-water mark of the allocated row IDs.
        self._id_marks = f"{folder}/row_ids"

    def append(self, df: DataFrame, *aggregates: Column) -> dict:
        metrics = super().append(
            _with_utc_date(df), F.max("row_id").alias("last_row_id"), *aggregates
        )
        if (metrics["last_row_id"] or 0) > (self._last_marked_id() or 0):
            self._mark_id(metrics["last_row_id"])
        return metrics

    def compact(self, versions: DataFrame | None = None) -> DataFrame:
        return super().compact(None if versions is None else _with_utc_date(versions))

    def current_for(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a materialized `df`, and possibly others from the same dates."""
        return self.current_around(
            df.select(*self.key), *df.agg(*_merge_report_aggregates()).first()
        )

    def upsert(self, changes: DataFrame, load_name: str) -> MergeReport:
        """Upsert collapsed changes, overwriting stored values. A rerun writes only what the load has not yet written."""
        return self._merge(changes, merging.overwrite, load_name)

    def revise(
        self, changes: DataFrame, load_name: str, *, over_adopted: bool = False
    ) -> MergeReport:
        """Merge collapsed changes that may be late, duplicated or out of order, using last-write-wins per column."""
        return self._merge(
            changes, partial(merging.revise, over_adopted=over_adopted), load_name
        )

    def _merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
        load_name: str,
    ) -> MergeReport:
        """Merge changes, reading only the affected dates. Their number is bounded by date range, not data volume."""
        observation = Observation()
        position_columns = {
            "task": spark_partition_id(),
            "place": monotonically_increasing_id() % _ROWS_PER_TASK,
        }
        indexed_changes = changes.withColumns(position_columns).observe(
            observation,
            *_merge_report_aggregates(),
            *(F.max(name).alias(name) for name in position_columns),
        )
        with materialized(indexed_changes, "changes") as staged_changes:
            n_keys = observation.get["n_keys"]
            dates = observation.get["days"]
            if not n_keys:
                return MergeReport()
            current_rows = self.current_around(
                staged_changes.select(*self.key), n_keys, dates
            )
            row_id = self._reserve_ids(
                observation.get["task"] + 1, observation.get["place"] + 1
            )
            versions = merge_fn(
                current_rows, staged_changes.withColumn("new_row_id", row_id), load_name
            )
            counts = self.append(
                versions, *merging.count_outcomes("inserted", "changed")
            )
        n_inserted = counts["n_inserted"]
        n_changed = counts["n_changed"]
        report = MergeReport(
            n_inserted,
            n_changed,
            n_keys - n_inserted - n_changed,
            min(dates),
            max(dates),
        )
        log.info(
            "%s: %d rows inserted and %d changed, %s to %s.",
            load_name,
            n_inserted,
            n_changed,
            min(dates),
            max(dates),
        )
        return report

    def _reserve_ids(self, n_tasks: int, max_rows_per_task: int) -> Column:
        """Reserve a row ID per `task` and `place`, above all earlier IDs. They stay reserved even if the write fails."""
        last_id = self._last_marked_id()
        if last_id is None:
            last_id = self.versions().agg(F.max("row_id")).first()[0] or 0
        self._mark_id(last_id + n_tasks * max_rows_per_task)
        return col("place") * n_tasks + col("task") + (last_id + 1)

    def _last_marked_id(self) -> int | None:
        return max(
            map(int, filesystem.glob_paths(self.spark, self._id_marks, "[-0-9]*")),
            default=None,
        )

    def _mark_id(self, row_id: int) -> None:
        filesystem.touch(self.spark, f"{self._id_marks}/{row_id}")
