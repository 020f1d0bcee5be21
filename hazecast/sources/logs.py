"""Append-only tables: refreshed and quarantined payloads, hazardous alerts and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from hazecast import schemas
from hazecast.sources import filesystem
from hazecast.sources.editions import AppendOnlyTable


class Quarantine(AppendOnlyTable):
    """Payloads that produced no rows, each stored once with its body and rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            f"{schemas.RAW_PAYLOADS}, verdict STRING, reason STRING",
            ["payload_id"],
        )


class RefreshLog(AppendOnlyTable):
    """A log of each refresh payload's effect on the store, written before the merge. Markers track completed runs."""

    _SCHEMA = """
        payload_id BIGINT, city STRING, run_no INT, verdict STRING,
        n_inserted BIGINT, n_overwritten BIGINT, n_outdated BIGINT"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, self._SCHEMA, ["payload_id"])
        self._markers = f"{folder}/finished"

    def last_run(self) -> int:
        """Return the latest run number. Each run commits exactly one edition."""
        return len(self._editions.complete())

    def is_finished(self, run_no: int) -> bool:
        return run_no == 0 or filesystem.exists(self.spark, f"{self._markers}/{run_no}")

    def finish(self, run_no: int) -> None:
        filesystem.touch(self.spark, f"{self._markers}/{run_no}")


class AlertLog(AppendOnlyTable):
    """Hazardous alerts, keyed by city, forecast date and run time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, schemas.ALERT_LOG, ["city", "forecast_date", "created_at"]
        )


class ModelRegistry(AppendOnlyTable):
    """Registered models, keyed by city, horizon and run.

    `model_version` is not unique: entries from other sources may share it. A run identifies its own entries by
    `registered_as`, a copy of `model_version` that only `register` writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, schemas.MODEL_REGISTRY, ["city", "horizon", "registered_as"]
        )

    def register(self, entries: DataFrame, *, promote: bool = True) -> None:
        """Append unregistered entries, assigning IDs in run order and above all existing IDs.

        Save a model before registering it, so that no entry references a missing artifact.
        """
        last_id = self.read().agg(F.max("model_id")).first()[0] or 0
        entries = entries.withColumn("registered_as", col("model_version"))
        sort_columns = [
            name for name in ("run_id", *self.identity) if name in entries.columns
        ]
        # IDs increase with the sort order across partitions, which avoids numbering all rows in a single task.
        new_columns = {
            "model_id": monotonically_increasing_id() + (last_id + 1),
            "promoted": lit(promote),
        }
        self.append_any(
            self.missing(entries).orderBy(*sort_columns).withColumns(new_columns)
        )
