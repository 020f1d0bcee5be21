"""A keyed merge-on-read table on plain Parquet, updated by appending new row versions."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count, max_by, struct

from hazecast.operators.crowding import sort_task_count
from hazecast.operators.versions import prefilter_by_keys, latest_per_key
from hazecast.schemas import PARTITION_COLUMN
from hazecast.sources import filesystem
from hazecast.sources.editions import EditionFolders, conform_to_schema
from hazecast.sources.tables import create_empty_table
from hazecast.sources.workspace import materialized


class VersionedTable:
    """A table in which the current row for each key is the one with the highest `version`.

    An update writes only the affected rows, and an interrupted write leaves only complete, valid
    rows. With `by_day`, the table is partitioned by its `utc_date` column, which is derived from the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        *,
        by_day: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.key = tuple(key)
        self.version = tuple(version)
        self._folders = [PARTITION_COLUMN] if by_day else []
        self._editions = EditionFolders(spark, folder)

    def exists(self) -> bool:
        return self._editions.latest() is not None

    def versions(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return all row versions, including superseded ones. With `dates`, list and read only those partitions."""
        edition = self._editions.latest()
        paths = [edition] if edition else []
        if edition and dates is not None:
            partition_names = {f"{PARTITION_COLUMN}={day}" for day in dates}
            paths = [
                f"{edition}/{name}"
                for name in filesystem.list_names(self.spark, edition)
                if name in partition_names
            ]
        if not paths:
            return create_empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", edition)
            .parquet(*paths)
        )

    def current(self) -> DataFrame:
        """Return the latest version of each key.

        Most keys have one version, so shuffle first: sorting whole files before the shuffle would only spill.
        Range partitioning keeps adjacent keys together, which improves compression.
        """
        versions = self.versions()
        n_tasks = sort_task_count(self.spark, versions.count())
        repartition_args = (n_tasks, *self.key) if n_tasks else self.key
        return latest_per_key(
            versions.repartitionByRange(*repartition_args), self.key, self.version
        )

    def current_around(
        self, keys: DataFrame, n_keys: int, dates: Collection[date]
    ) -> DataFrame:
        """Return the current rows for `dates` that match `keys` on its columns. Other rows may be included too."""
        return latest_per_key(
            prefilter_by_keys(self.versions(dates), keys, n_keys),
            self.key,
            self.version,
        )

    def append(self, df: DataFrame, *aggregates: Column) -> dict:
        """Append row versions and return the given aggregates by name, as observed during the write."""
        observation = Observation()
        observed_df = self._balanced(df).observe(
            observation, count("*").alias("n_rows"), *aggregates
        )
        writer = self._writer(observed_df, self.schema)
        if path := self._editions.latest():
            writer.mode("append").save(path)
        else:
            self._editions.publish(writer)
        return observation.get

    def append_missing(self, df: DataFrame, dates: Collection[date]) -> None:
        """Append the rows whose keys are new. Only the partitions for `dates` are read, so they must cover `df`."""
        with materialized(
            df.join(self.versions(dates), list(self.key), "left_anti"), "additions"
        ) as new_rows:
            if not new_rows.isEmpty():
                self.append(new_rows)

    def compact(self, versions: DataFrame | None = None) -> DataFrame:
        """Write a new edition with only the latest row per key from `versions`, which defaults to this table's rows.

        Return the written rows, with `n_versions` counting the versions that each replaced. Readers switch to the
        new edition only once it is committed.
        """
        df = conform_to_schema(
            self.versions() if versions is None else versions, self.schema
        )
        # Partition by the output sort order, so that one shuffle serves both the deduplication and the write.
        sort_columns = list(dict.fromkeys([*self._folders, *self.key]))
        value_columns = [name for name in df.columns if name not in sort_columns]
        grouped = df.repartitionByRange(*sort_columns).groupBy(*sort_columns)
        latest_df = grouped.agg(
            max_by(struct(*value_columns), struct(*self.version)).alias("newest"),
            count("*").alias("n_versions"),
        )
        schema = f"{self.schema}, n_versions BIGINT"
        compacted_df = latest_df.select(*sort_columns, "newest.*", "n_versions")
        return self.spark.read.schema(schema).parquet(
            self._editions.publish(self._writer(compacted_df, schema))
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows, splitting large partitions and coalescing small ones to produce well-sized files."""
        return df.hint("rebalance", *self._folders)

    def _writer(self, df: DataFrame, schema: str) -> DataFrameWriter:
        """Build a writer that sorts files by key, so that scans for a given city can skip most of them."""
        sorted_df = conform_to_schema(df, schema).sortWithinPartitions(
            *self._folders, *self.key
        )
        return sorted_df.write.format("parquet").partitionBy(*self._folders)
