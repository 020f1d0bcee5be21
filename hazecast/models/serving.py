"""Serving for models of any format in the registry written by the training jobs.

Saved files can be missing or corrupt, so models are validated before any row is routed to them. A model that fails
to load is treated as absent: it produces no scores, and the hourly forecast falls back to the one-day model for its hours.
"""

import logging
from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from hazecast.concurrency import run_concurrently
from hazecast.models.candidates import apply_model, load_model
from hazecast.models.forests import FORESTS_SCHEMA, with_forest_prediction
from hazecast.operators.registry import (
    LOST,
    PACKED_FOREST,
    SPARK_ML,
    production_entries,
    is_saved,
    pooled_models,
)
from hazecast.operators.scoring import CHUNK_COLUMN, Scorer, with_linear_prediction
from hazecast.operators.versions import union_all
from hazecast.settings import HORIZONS
from hazecast.sources import filesystem
from hazecast.sources.tables import create_empty_table
from hazecast.sources.workspace import materialize, materialized

log = logging.getLogger(__name__)

_FOREST_KEY = ["city", "model_horizon", "model_path"]
# A pooled forest takes tens of megabytes, so cache only as many as can be in production at once.
_MAX_CACHED_MODELS = len(HORIZONS)


class ServingContext(NamedTuple):
    """A registry with unloadable models marked as unusable, and a scorer for the usable ones."""

    registry: DataFrame
    score: Scorer


def load_production(registry: DataFrame) -> ServingContext:
    """Validate and load the production models. Demoted models are never read."""
    if not has_saved_models(registry):
        return ServingContext(registry, with_linear_prediction)
    production_df = production_entries(registry)
    saved_models = SavedModels(production_df)
    return ServingContext(saved_models.marked(production_df), saved_models.score)


def has_saved_models(registry: DataFrame) -> bool:
    return not registry.where(is_saved()).isEmpty()


def load_pooled_models(registry: DataFrame) -> dict[int, PipelineModel]:
    """Load each horizon's pooled production model using only the registry and the saved files."""
    entries = pooled_models(registry).select("horizon", "model_path").collect()
    return {horizon: model for horizon, path in entries if (model := load_model(path))}


def forest_checksum() -> Column:
    """Return a checksum over a forest's parts. It is registered with the model to detect missing or modified parts."""
    return bit_xor(xxhash64("forest"))


class SavedModels:
    """Loads, validates and applies the saved models referenced by a set of registry entries.

    A training run saves all its per-city forests under one path, so there are few paths regardless of the city count.
    Those forests stay in a DataFrame and are validated and applied through joins.
    """

    def __init__(self, entries: DataFrame):
        spark = entries.sparkSession
        saved_df = entries.where(is_saved())
        artifacts = sorted(
            saved_df.select("model_format", "model_path").distinct().collect()
        )
        pooled_paths = [
            path for model_format, path in artifacts if model_format == SPARK_ML
        ]
        forest_dfs = [
            _read_forests(spark, path)
            for model_format, path in artifacts
            if model_format == PACKED_FOREST
        ]

        self._load: Callable[[str], PipelineModel | None] = lru_cache(
            _MAX_CACHED_MODELS
        )(load_model)
        load_results = run_concurrently(
            spark,
            (partial(self._loads, path) for path in pooled_paths),
            _MAX_CACHED_MODELS,
        )
        self._pooled = [
            path for path, has_loaded in zip(pooled_paths, load_results) if has_loaded
        ]
        self._forests = union_all(forest_dfs) if forest_dfs else None
        self._lost = (
            self._find_lost(saved_df) if forest_dfs or not all(load_results) else None
        )

    def marked(self, entries: DataFrame) -> DataFrame:
        """Set `model_format` to `LOST` for entries whose model failed to load."""
        if self._lost is None:
            return entries
        model_format = when(col("_is_lost"), LOST).otherwise(col("model_format"))
        return (
            entries.join(self._lost, "model_id", "left")
            .withColumn("model_format", model_format)
            .drop("_is_lost")
        )

    def score(self, routed_df: DataFrame) -> DataFrame:
        """Add `prediction` to rows that are either joined to a usable model or unmatched."""
        scored_dfs = [with_linear_prediction(routed_df.where(~is_saved()))]
        scored_dfs += self._by_pooled_models(
            routed_df.where(col("model_format") == SPARK_ML)
        )
        if self._forests is not None:
            scored_dfs.append(
                _score_with_city_forests(
                    routed_df.where(col("model_format") == PACKED_FOREST), self._forests
                )
            )
        return union_all(scored_dfs)

    def _loads(self, path: str) -> bool:
        return self._load(path) is not None

    def _find_lost(self, saved_df: DataFrame) -> DataFrame | None:
        unloadable_df = saved_df.where(
            ~col("model_path").isin(self._pooled)
        ).withColumnRenamed("horizon", "model_horizon")
        if self._forests is not None:
            checksums_df = self._forests.groupBy(*_FOREST_KEY).agg(
                forest_checksum().alias("found")
            )
            unloadable_df = unloadable_df.join(checksums_df, _FOREST_KEY, "left").where(
                "found IS NULL OR found != checksum"
            )
        unloadable_df = unloadable_df.select(
            "model_id", lit(True).alias("_is_lost")
        ).distinct()
        if not (n_unloadable := unloadable_df.count()):
            return None
        log.warning(
            "The saved files of %d models are missing or unreadable, so they count as no model.",
            n_unloadable,
        )
        return materialize(unloadable_df, "lost-models")

    def _by_pooled_models(self, df: DataFrame) -> list[DataFrame]:
        def score_with_model(df: DataFrame, path: str) -> DataFrame:
            return apply_model(self._load(path), df.where(col("model_path") == path))

        if len(self._pooled) <= _MAX_CACHED_MODELS:
            return [score_with_model(df, path) for path in self._pooled]
        # Materialize each model's scores so that the model can be evicted from the cache.
        with materialized(df, "routed-rows") as df:
            return [
                materialize(score_with_model(df, path), "scores")
                for path in self._pooled
            ]


def _score_with_city_forests(df: DataFrame, forests_df: DataFrame) -> DataFrame:
    """Score rows with per-city forests. Only the required forests are shuffled, with one copy per chunk of a skewed city."""
    keys = [*_FOREST_KEY, CHUNK_COLUMN] if CHUNK_COLUMN in df.columns else _FOREST_KEY
    required_keys_df = materialize(df.select(*keys).distinct(), "wanted-forests")
    return with_forest_prediction(
        df, forests_df.join(required_keys_df, _FOREST_KEY), keys
    )


def _read_forests(spark: SparkSession, path: str) -> DataFrame:
    """Read saved forests, skipping corrupt files. A corrupt file only invalidates the forests with a part stored in it."""
    reader = spark.read.schema(FORESTS_SCHEMA).option("ignoreCorruptFiles", True)
    forests_df = (
        reader.parquet(path)
        if filesystem.exists(spark, path)
        else create_empty_table(spark, FORESTS_SCHEMA)
    )
    return forests_df.withColumnRenamed("horizon", "model_horizon").withColumn(
        "model_path", lit(path)
    )
