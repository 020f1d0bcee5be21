"""Candidate models trained on pooled data from all cities. Each is a Spark ML `PipelineModel`."""

import gc
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial
from threading import Lock
from typing import NamedTuple, TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from hazecast.models.forests import Forest
from hazecast.models.groves import InGroves
from hazecast.models.ridge import fit_ridge
from hazecast.models.similar_shards import in_similar_shards
from hazecast.operators.training_data import in_shards, resolve_shard_count
from hazecast.schemas import FEATURES
from hazecast.settings import SEED
from hazecast.sources.workspace import cached

log = logging.getLogger(__name__)

T = TypeVar("T")

# Fits a model on the training data for one horizon.
Candidate = Callable[[DataFrame], PipelineModel]

# Memory limit for the histograms a task builds in one pass. Several tasks share an executor's memory.
_HISTOGRAM_MEGABYTES = 16

# Above this row count, scanning the data dominates tree training time.
MANY_ROWS = 500_000

# A single fit with this many shards per core saturates the cluster.
_SHARDS_PER_CORE = 3
_WHOLE_CLUSTER = Lock()


class LinearScorer(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds `prediction`, an intercept plus a weighted sum of the input columns."""

    weights = Param(
        Params._dummy(),
        "weights",
        "one weight per input column",
        TypeConverters.toListFloat,
    )
    intercept = Param(
        Params._dummy(), "intercept", "the constant term", TypeConverters.toFloat
    )

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            f"{name} * {weight!r}D"
            for name, weight in zip(self.getInputCols(), self.getOrDefault("weights"))
        )
        return dataset.withColumn(
            "prediction",
            expr(" + ".join([f"{self.getOrDefault('intercept')!r}D", *terms])),
        )


def build_linear_model(
    coefficients: Row, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Wrap a `fit_ridge` result row in a model that can be applied, saved and loaded like the other candidates."""
    return PipelineModel(
        [
            LinearScorer(
                inputCols=features,
                weights=coefficients.weights,
                intercept=coefficients.intercept,
            )
        ]
    )


def fit_linear(
    train: DataFrame, features: Sequence[str] = FEATURES, alpha: float = 1.0
) -> PipelineModel:
    (coefficients,) = fit_ridge(train, ["horizon"], features, alpha).collect()
    return build_linear_model(coefficients, features)


def _get_fit_lock(spark: SparkSession, shards: int) -> AbstractContextManager:
    """Return a lock for fits that saturate the cluster. Concurrent ones would evict each other's cached data to disk."""
    return (
        _WHOLE_CLUSTER
        if shards >= _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
        else nullcontext()
    )


def _fit_in_shards(
    sharded_df: DataFrame,
    features: Sequence[str],
    *stages: Estimator | Transformer,
    keep: bool = False,
) -> PipelineModel:
    """Fit a pipeline on sharded data. `keep` caches the shards, which Spark ML scans repeatedly before the first tree."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = sharded_df.select("label", *features)
    with cached(train_df) if keep else nullcontext():
        return Pipeline(stages=[assembler, *stages]).fit(train_df)


def fit_random_forest(
    train: DataFrame, features: Sequence[str] = FEATURES, forest: Forest = Forest()
) -> PipelineModel:
    """Fit a Spark ML random forest on all rows, clipping predictions to the label range to guard against rounding error."""
    # Earlier forests stay on the JVM heap until Python collects the reference cycles that hold their handles.
    gc.collect()
    n_rows, min_label, max_label = train.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    shards = resolve_shard_count(train.sparkSession, n_rows)
    is_large = n_rows > MANY_ROWS
    sharded_df = (
        in_similar_shards(train, features, n_rows, shards)
        if is_large
        else in_shards(train, shards)
    )
    regressor = RandomForestRegressor(
        numTrees=forest.trees,
        maxDepth=forest.depth,
        maxBins=forest.bins,
        featureSubsetStrategy="all",
        seed=forest.seed,
        maxMemoryInMB=_HISTOGRAM_MEGABYTES,
        predictionCol="mean",
    )
    estimator = InGroves(regressor) if is_large else regressor
    clip_sql = f"SELECT *, least(greatest(mean, {min_label!r}D), {max_label!r}D) AS prediction FROM __THIS__"
    with _get_fit_lock(train.sparkSession, shards):
        return _fit_in_shards(
            sharded_df, features, estimator, SQLTransformer(statement=clip_sql)
        )


def fit_boosted_trees(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 8,
    depth: int = 6,
    bins: int = 32,
    seed: int = SEED,
) -> PipelineModel:
    regressor = GBTRegressor(
        maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.3, seed=seed
    )
    n_rows = train.count()
    shards = resolve_shard_count(train.sparkSession, n_rows)
    with _get_fit_lock(train.sparkSession, shards):
        return _fit_in_shards(
            in_shards(train, shards), features, regressor, keep=n_rows > MANY_ROWS
        )


class Hyperparameters(NamedTuple):
    """Tunable hyperparameters: the ridge penalty and the forest's maximum depth."""

    penalty: float = 1.0
    depth: int = Forest().depth


def standard_candidates(
    seed: int = SEED, params: Hyperparameters = Hyperparameters()
) -> dict[str, Candidate]:
    """Return the standard candidates in tie-breaking order."""
    return {
        "Ridge": partial(fit_linear, alpha=params.penalty),
        "RandomForest": partial(
            fit_random_forest, forest=Forest(depth=params.depth, seed=seed)
        ),
        "GBT": partial(fit_boosted_trees, seed=seed),
    }


def feature_names(model: PipelineModel) -> list[str]:
    return model.stages[0].getInputCols()


def apply_model(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add `prediction` to stored rows (null without a model). Null features are scored as 0 but stay null in the output."""
    if model is None:
        return rows.withColumn("prediction", lit(None).cast("double"))
    input_df = rows.selectExpr(
        "struct(*) AS _row",
        *(f"coalesce({name}, 0D) AS {name}" for name in feature_names(model)),
    )
    return model.transform(input_df).select("_row.*", "prediction")


def try_or_none(description: str, step: Callable[[], T]) -> T | None:
    """Return the result of `step`, or log the error and return None, so that one bad model does not fail the run."""
    try:
        return step()
    except Exception:
        log.exception("%s failed and is left out.", description)
        return None


def load_model(path: str) -> PipelineModel | None:
    """Load a saved model, or return None if it is missing or unreadable."""
    return try_or_none(f"Loading {path}", lambda: PipelineModel.load(path))
