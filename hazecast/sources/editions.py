"""Atomic writes on plain files.

Every write goes to a new numbered subfolder (an edition), which is committed once it has a `_SUCCESS` marker.
A job that fails midway therefore does not affect readers. This module never deletes data:
superseded and uncommitted editions are left to the storage retention policy.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hazecast.sources import filesystem
from hazecast.sources.tables import create_empty_table
from hazecast.sources.workspace import materialized

_EDITION_PATTERN = re.compile(r"edition=(\d+)")
# The leading underscore hides compacted snapshots from readers of the whole table folder, avoiding duplicate rows.
_COMPACTION_MARKER_PREFIX = "_through-"


@dataclass(frozen=True)
class EditionFolders:
    """The numbered edition subfolders of a folder. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def publish(self, writer: DataFrameWriter) -> str:
        """Write the next edition with a configured writer and return its path."""
        path = self._next_path()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def publish_by(self, write_fn: Callable[[str], None]) -> str:
        """Like `publish`, but call `write_fn` with the edition path instead of using a Spark writer."""
        path = self._next_path()
        write_fn(path)
        filesystem.touch(self.spark, f"{path}/_SUCCESS")
        return path

    def complete(self) -> list[str]:
        """Return the paths of the committed editions, oldest first."""
        return list(self.complete_after(0).values())

    def complete_after(self, last_edition: int) -> dict[int, str]:
        """Return the committed edition paths after `last_edition`, keyed by number, without checking earlier ones."""
        edition_glob = (
            ",".join(
                f"{number:06d}" for number in self._numbers() if number > last_edition
            )
            if last_edition
            else "*"
        )
        markers = (
            filesystem.glob_paths(
                self.spark, self.folder, f"edition={{{edition_glob}}}/_SUCCESS"
            )
            if edition_glob
            else []
        )
        return {
            number: self._path(number)
            for number in sorted(
                int(_EDITION_PATTERN.match(name)[1]) for name in markers
            )
        }

    def latest(self) -> str | None:
        return next(
            filter(self._is_complete, map(self._path, reversed(self._numbers()))), None
        )

    def _numbers(self) -> list[int]:
        matches = map(
            _EDITION_PATTERN.fullmatch, filesystem.list_names(self.spark, self.folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _next_path(self) -> str:
        return self._path(max(self._numbers(), default=0) + 1)

    def _path(self, number: int) -> str:
        return f"{self.folder}/edition={number:06d}"

    def _is_complete(self, path: str) -> bool:
        return filesystem.exists(self.spark, f"{path}/_SUCCESS")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                field.name
                if field.name in existing_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in StructType.fromDDL(schema)
        )
    )


class AppendOnlyTable:
    """An append-only Parquet table with one edition per append. Use `compact` to keep reads fast."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key_columns: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.identity = list(key_columns)
        self._editions = EditionFolders(spark, folder)

    def exists(self) -> bool:
        return self._editions.latest() is not None

    def read(self) -> DataFrame:
        return self._read(self._parts())

    def compact(self) -> None:
        """Copy all rows into one snapshot. Once it is committed, readers use it instead of the editions it covers."""
        edition_paths = self._parts()
        if len(edition_paths) > 1:
            self._compacted(max(edition_paths)).publish(
                self._read(edition_paths).hint("rebalance").write.format("parquet")
            )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet."""
        return df.join(
            self.read().select(*self.identity).distinct(), self.identity, "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically."""
        self._editions.publish(
            conform_to_schema(df, self.schema).write.format("parquet")
        )

    def append_any(self, df: DataFrame) -> None:
        """Like `append`, but do not create an edition for empty input."""
        with materialized(conform_to_schema(df, self.schema), "additions") as new_rows:
            if not new_rows.isEmpty():
                self.append(new_rows)

    def append_missing(self, df: DataFrame) -> None:
        """Append only rows with new keys, so that reruns are idempotent."""
        self.append_any(self.missing(df))

    def _parts(self) -> dict[int, str]:
        """Return the paths of the latest snapshot and later editions, keyed by the last edition that each covers."""
        names = filesystem.glob_paths(
            self.spark, self._editions.folder, f"{_COMPACTION_MARKER_PREFIX}*"
        )
        for last_edition in sorted(
            (int(name.removeprefix(_COMPACTION_MARKER_PREFIX)) for name in names),
            reverse=True,
        ):
            if path := self._compacted(last_edition).latest():
                return {
                    last_edition: path,
                    **self._editions.complete_after(last_edition),
                }
        return self._editions.complete_after(0)

    def _compacted(self, last_edition: int) -> EditionFolders:
        return EditionFolders(
            self.spark,
            f"{self._editions.folder}/{_COMPACTION_MARKER_PREFIX}{last_edition:06d}",
        )

    def _read(self, edition_paths: dict[int, str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*edition_paths.values())
            if edition_paths
            else create_empty_table(self.spark, self.schema)
        )
