"""Two storage layouts for raw JSON payloads. Both are read back as a DataFrame of deliveries.

`DailyArchive` stores each day's documents in large JSON Lines files, which scales to many cities.
`FileArchive` stores one file per delivery, matching the fetchers' output.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    inline,
    json_tuple,
    pmod,
    regexp_replace,
    substring_index,
    xxhash64,
)

from hazecast.functions.clock import parse_instant
from hazecast.operators.crowding import shuffle_partitions
from hazecast.operators.deliveries import day_file_name, distinct
from hazecast.operators.versions import latest_per_key
from hazecast.sources import filesystem
from hazecast.sources.editions import EditionFolders, AppendOnlyTable
from hazecast.sources.reports import TIME_OPTIONS
from hazecast.sources.tables import create_empty_table
from hazecast.sources.workspace import materialize

_API_CALL_TYPE = "STRUCT<provider STRING, fetch_id BIGINT>"
_ENVELOPE_SCHEMA = f"city STRING, fetched_at TIMESTAMP, calls STRUCT<air {_API_CALL_TYPE}, weather {_API_CALL_TYPE}>"
_LINES_SCHEMA = "value STRING, edition INT, fetch_date DATE"
_MANIFEST_SCHEMA = "stored_as STRING, payload_id BIGINT, city STRING, file_name STRING, fetched_at TIMESTAMP"
_FILES_PER_BUCKET = 1000
# Above 32 folders, Spark lists each in its own task. With fewer buckets, that would mean one task per delivery.
_MIN_BUCKETS = 40
# Spark plans an input split for every few dozen files, however small. Coalesce this many splits into one task.
_SPLITS_PER_TASK = 32


class DailyArchive:
    """An archive of one JSON document per city and day, partitioned by fetch date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._editions = EditionFolders(spark, folder)

    def add(self, documents: DataFrame) -> None:
        """Archive documents by `fetch_date`. Each supersedes only the document with the same city and date."""
        writer = (
            documents.hint("rebalance", "fetch_date")
            .write.format("json")
            .partitionBy("fetch_date")
        )
        self._editions.publish(writer.options(**TIME_OPTIONS))

    def deliveries(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the latest document per city and day in the date range, with its `fetch_date` and source `calls`."""
        paths = [path for path in self._editions.complete() if self._has_days(path)]
        reader = self.spark.read.schema(_LINES_SCHEMA).option(
            "basePath", self._editions.folder
        )
        lines = (
            reader.text(paths)
            if paths
            else create_empty_table(self.spark, _LINES_SCHEMA)
        )
        lines = lines.where(
            col("fetch_date").between(start_date.isoformat(), end_date.isoformat())
        )
        documents = lines.select(
            "*", inline(array(from_json("value", _ENVELOPE_SCHEMA, TIME_OPTIONS)))
        )
        return latest_per_key(
            documents, ["city", "fetch_date"], ["fetched_at", "edition"]
        ).select(
            xxhash64("value").alias("payload_id"),
            "city",
            day_file_name(col("fetch_date")).alias("file_name"),
            "fetched_at",
            col("value").alias("body"),
            "fetch_date",
            "calls",
        )

    def _has_days(self, path: str) -> bool:
        return any(
            name.startswith("fetch_date=")
            for name in filesystem.list_names(self.spark, path)
        )


class FileArchive:
    """A directory tree of multi-line JSON files, with a manifest that maps each file to its delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._editions = EditionFolders(spark, f"{folder}/deliveries")
        self._manifest = AppendOnlyTable(
            spark, f"{folder}/manifest", _MANIFEST_SCHEMA, ["payload_id"]
        )

    def add(self, deliveries: DataFrame) -> None:
        """Write each new delivery as a file, on any file system that the session can access.

        Spark chooses its own file names, so each delivery gets a folder, and the folders are hashed into buckets.
        The manifest is written last, so a rerun retries any delivery that it does not list.
        """
        new_deliveries = self._manifest.missing(distinct(deliveries))
        if not (n_new := new_deliveries.count()) and self._manifest.exists():
            return
        new_deliveries = new_deliveries.withColumn(
            "shelf",
            pmod(xxhash64("payload_id"), max(_MIN_BUCKETS, n_new // _FILES_PER_BUCKET)),
        )
        bodies = new_deliveries.selectExpr(
            "shelf", "payload_id", "coalesce(body, '') AS body"
        )
        if filesystem.get_local_path(self.spark, self.folder):
            edition = self._editions.publish_by(partial(_write_to_mount, bodies))
        else:
            writer = bodies.repartition(
                shuffle_partitions(self.spark), "shelf"
            ).write.format("text")
            edition = self._editions.publish(
                writer.partitionBy("shelf", "payload_id").option("compression", "none")
            )
        path_template = (
            f"{edition.removeprefix(f'{self.folder}/')}/shelf=%d/payload_id=%d"
        )
        self._manifest.append(
            new_deliveries.withColumn(
                "stored_as", format_string(path_template, "shelf", "payload_id")
            )
        )

    def scan(self) -> "ArchiveScan":
        """List the archive recursively. This is expensive on an object store, so later steps reuse the result."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.option("pathGlobFilter", "{*.json,part-*.txt}").load(self.folder)
        n_tasks = files.select("path").rdd.getNumPartitions() // _SPLITS_PER_TASK
        files = files.coalesce(
            max(n_tasks, 2 * self.spark.sparkContext.defaultParallelism)
        )
        root_depth = len(
            re.findall("[^/]+", filesystem.qualify_path(self.spark, self.folder))
        )
        # Strip the trailing newline that Spark's text writer adds to each file.
        content_sql = "if(endswith(path, '.json'), content, substring(content, 1, length(content) - 1))"
        files = files.select(
            regexp_replace(
                "path", rf"^([^/]+/+){{{root_depth}}}|/part-[^/]*\.txt$", ""
            ).alias("stored_as"),
            "path",
            "modificationTime",
            expr(f"nullif(make_valid_utf8(string({content_sql})), '') AS body"),
        )
        return ArchiveScan(self._manifest.read(), files)

    def deliveries(self) -> DataFrame:
        scan = self.scan()
        return scan.with_bodies(scan.listing()).select(
            "payload_id", "city", "file_name", "fetched_at", "body"
        )


def _write_to_mount(bodies: DataFrame, edition: str) -> None:
    """Write directly in the layout of Spark's text writer, which can spawn several processes per file on a mount."""
    root = filesystem.get_local_path(bodies.sparkSession, edition)

    def write_partition(rows: Iterable[Row]) -> None:
        # Readers skip underscore-prefixed files, so a task that runs twice leaves one complete file per delivery.
        temp_name = f"_{uuid.uuid4().hex}"
        for bucket, payload_id, body in rows:
            folder = Path(root, f"shelf={bucket}", f"payload_id={payload_id}")
            folder.mkdir(parents=True, exist_ok=True)
            (folder / temp_name).write_bytes(body + b"\n")
            (folder / temp_name).replace(folder / "part-0.txt")

    bodies.selectExpr("shelf", "payload_id", "binary(body)").foreachPartition(
        write_partition
    )


@dataclass(frozen=True)
class ArchiveScan:
    """A snapshot of a `FileArchive` at listing time. File contents are read only by steps that use `body`."""

    manifest: DataFrame
    files: DataFrame

    def listing(self) -> DataFrame:
        """Return delivery metadata, without bodies, for every JSON file in the archive and every manifest entry.

        A file missing from the manifest keeps its own name and takes its city and fetch time from its body.
        The fetch time falls back to the file's modification time.
        """
        json_files = self.files.where(col("path").endswith(".json"))
        if json_files.isEmpty():
            return self.manifest
        parsed_files = json_files.select(
            "*", json_tuple("body", "city", "fetched_at").alias("city", "fetched_at")
        )
        truncated_fetched_at = regexp_replace("fetched_at", r"\.\d+", "")
        untracked_files = parsed_files.select(
            "stored_as",
            xxhash64("stored_as").alias("payload_id"),
            coalesce("city", "path").alias("city"),
            substring_index("path", "/", -1).alias("file_name"),
            coalesce(parse_instant(truncated_fetched_at), "modificationTime").alias(
                "fetched_at"
            ),
        ).join(self.manifest, "stored_as", "left_anti")
        return materialize(
            self.manifest.unionByName(untracked_files), "archive-listing"
        )

    def with_bodies(self, entries: DataFrame) -> DataFrame:
        """Join `body` onto selected `listing` rows, dropping other files. It is null for missing or empty files."""
        entries = materialize(entries, "chosen-files")
        files = self.files.select("stored_as", "body")
        missing_files = entries.join(files, "stored_as", "left_anti")
        return (
            files.join(entries, "stored_as")
            .unionByName(missing_files, allowMissingColumns=True)
            .drop("stored_as")
        )
