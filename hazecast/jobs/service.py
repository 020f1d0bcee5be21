"""Storage layout for a deployment's tables and job outputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.concurrency import run_concurrently
from hazecast.jobs.loading import FeatureLoader
from hazecast.models.serving import ServingContext, load_production
from hazecast.operators.registry import with_pooled_models
from hazecast.sources.archive import DailyArchive
from hazecast.sources.feature_store import FeatureStore
from hazecast.sources.logs import AlertLog, ModelRegistry, Quarantine, RefreshLog
from hazecast.sources.workspace import make_scratch_folder


@dataclass(frozen=True)
class Service:
    """Provides access to the tables under the root folder `home`. Each is empty until a job writes to it."""

    spark: SparkSession
    home: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Service:
        """Create an empty service in the cluster's shared folder, scoped to the lifetime of the Spark application."""
        return cls(spark, make_scratch_folder(spark, "service"))

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    @property
    def store(self) -> FeatureStore:
        return FeatureStore(self.spark, self.path("features"))

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("registry"))

    @property
    def alert_log(self) -> AlertLog:
        return AlertLog(self.spark, self.path("alerts"))

    @property
    def quarantine(self) -> Quarantine:
        return Quarantine(self.spark, self.path("quarantine"))

    @property
    def refreshed(self) -> RefreshLog:
        return RefreshLog(self.spark, self.path("refreshed"))

    @property
    def archive(self) -> DailyArchive:
        return DailyArchive(self.spark, self.path("archive"))

    def adopt(
        self,
        features: DataFrame | None = None,
        registry: DataFrame | None = None,
        alert_log: DataFrame | None = None,
    ) -> Service:
        """Seed the service's tables from the given DataFrames, skipping tables that already exist."""
        table_seeds = (
            (self.store, features),
            (self.registry, registry),
            (self.alert_log, alert_log),
        )
        steps = [
            partial(table.append, df)
            for table, df in table_seeds
            if df is not None and not table.exists()
        ]
        run_concurrently(self.spark, steps)
        return self

    def compact(self) -> None:
        """Rewrite the store without superseded versions, and compact each log's appends into one folder."""
        tables = (
            self.store,
            self.registry,
            self.alert_log,
            self.quarantine,
            self.refreshed,
        )
        run_concurrently(self.spark, (table.compact for table in tables))

    def loader(self, locations: DataFrame) -> FeatureLoader:
        return FeatureLoader(
            self.store, self.quarantine, self.refreshed, locations, self.home
        )

    def load_models(self, locations: DataFrame) -> ServingContext:
        """Load the current production models for `locations`, using only the persisted registry and model files."""
        return load_production(with_pooled_models(self.registry.read(), locations))
