"""Build labelled, imputed training data from city histories, and split and sample it."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hazecast.functions.numbers import count_nulls
from hazecast.operators.crowding import sort_task_count
from hazecast.operators.history import city_histories
from hazecast.operators.labels import TARGET_BY_HORIZON, with_shifted_targets
from hazecast.operators.series import Series, SeriesSet
from hazecast.schemas import FEATURES, FALLBACK_FEATURES, STORE_KEY, TARGETS
from hazecast.settings import (
    HORIZONS,
    MIN_ROWS_TO_SHIFT_TARGETS,
    MIN_ROWS_TO_TRAIN,
    SEED,
)

MODEL_KEY = ("city", "horizon")
LABEL_CANDIDATES = (*TARGETS, "us_aqi", "aqi")
TRAINING_COLUMNS = (*FEATURES, *LABEL_CANDIDATES)
MATRIX_COLUMNS = (*MODEL_KEY, "ts", "label_source", "label", *FALLBACK_FEATURES)

MIN_LABELLED_ROWS = 10
TEST_FRACTION = 0.2

# Number of tasks used to fit a model over all cities. If unset, it is derived from the row count.
SHARDS_SETTING = "spark.hazecast.trainingShards"
_MIN_SHARD_ROWS = 10_000
_MAX_SHARD_ROWS = 2_000_000


def _impute_features(series: Series, among: str | None = None) -> Series:
    """Impute null features with the group median (over rows matching `among`, if given), falling back to 0."""
    medians = {
        f"_median_{name}": expr(f"if({among}, {name}, NULL)" if among else name)
        for name in FEATURES
    }
    imputed = {name: expr(f"coalesce({name}, _median_{name}, 0D)") for name in FEATURES}
    return series.holding(
        series.with_medians(medians).rows.withColumns(imputed).drop(*medians)
    )


def _with_label_counts(history: Series) -> Series:
    return history.with_totals({f"_n_{name}": count(name) for name in LABEL_CANDIDATES})


def _expand_by_horizon(series: Series, horizons: Sequence[int]) -> Series:
    """Explode each row into one per labelled horizon, keeping groups whose `n_labelled` is large enough to train on.

    The label is the horizon's target. A city with no target values falls back to `us_aqi`, then to `aqi`.
    """

    def build_label_struct(horizon: int, source: str, column: str) -> str:
        return f"struct({horizon} AS horizon, '{source}' AS label_source, {column} AS label, _n_{column} AS n_labelled)"

    label_exprs = ", ".join(
        f"""CASE WHEN _n_{TARGET_BY_HORIZON[horizon]} > 0 THEN {build_label_struct(horizon, "target", TARGET_BY_HORIZON[horizon])}
                 WHEN _n_us_aqi > 0 THEN {build_label_struct(horizon, "us_aqi", "us_aqi")}
                 ELSE {build_label_struct(horizon, "aqi", "aqi")} END"""
        for horizon in horizons
    )
    df = (
        series.rows.selectExpr(
            *STORE_KEY, *FALLBACK_FEATURES, f"inline(array({label_exprs}))"
        )
        .where(f"label IS NOT NULL AND n_labelled >= {MIN_LABELLED_ROWS}")
        .withColumn(
            "us_aqi", expr("if(label_source = 'target', NULL, coalesce(us_aqi, 0D))")
        )
    )
    return series.regrouped(
        df.select(*MATRIX_COLUMNS, "n_labelled"), within=["horizon"], order=["ts"]
    )


def with_labels(history: Series) -> Series:
    """Add the shifted targets and the per-city non-null count of each candidate label."""
    return with_shifted_targets(history, counting=LABEL_CANDIDATES)


def _filter_trainable(labelled: Series) -> Series:
    return labelled.where(col("n_rows") >= MIN_ROWS_TO_TRAIN)


def prepare(labelled: Series, horizons: Sequence[int] = HORIZONS) -> Series:
    """Build the training matrix from `with_labels` output, imputing nulls with the median of all the city's rows."""
    return _expand_by_horizon(
        _impute_features(_filter_trainable(labelled)), sorted(set(horizons))
    )


def training_matrix(store: DataFrame, horizons: Sequence[int] = HORIZONS) -> SeriesSet:
    """Build training rows from the feature store, grouped by city and horizon.

    Rows are exploded per horizon after the shuffle, so partitions are sized by output rows rather than input bytes.
    """
    n_partitions = sort_task_count(
        store.sparkSession, len(set(horizons)) * store.count()
    )
    return (
        city_histories(store, TRAINING_COLUMNS, n_partitions)
        .map(with_labels)
        .map(prepare, horizons)
    )


def pooled_matrix(store: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return the rows with true future labels, for fitting one model per horizon over all cities."""
    df = training_matrix(store, horizons).rows.where("label_source = 'target'")
    return df.select(*MODEL_KEY, "ts", "label", *FEATURES)


def _draw(seed: int) -> Column:
    """Hash the row key into a seeded pseudo-random number, independent of the row's values and file position."""
    return xxhash64(lit(seed), *MODEL_KEY, "ts")


def held_out_size(test_share: float = TEST_FRACTION) -> Column:
    """Return the group's test set size, rounded up. Decimal arithmetic ensures that 0.2 * 15 is exactly 3."""
    return ceil(col("n_labelled") * Decimal(str(test_share))).cast("long")


def with_random_split(
    df: DataFrame, seed: int = SEED, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add `split`: `test` for approximately `test_share` of the rows, `train` for the rest. Requires no shuffle."""
    is_test = shiftrightunsigned(_draw(seed), 11) < test_share * 2**53
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def default_shards(n_rows: int) -> int:
    """Return the default shard count.

    Each shard sends a fixed amount of statistics, so shards grow in size (up to a limit) as well as in number.
    """
    return math.ceil(
        max(1, math.sqrt(n_rows / _MIN_SHARD_ROWS), n_rows / _MAX_SHARD_ROWS)
    )


def resolve_shard_count(spark: SparkSession, n_rows: int) -> int:
    return int(spark.conf.get(SHARDS_SETTING, "0")) or default_shards(n_rows)


def in_shards(df: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Partition and sort rows by key hash, so each shard is a deterministic, representative sample.

    Spark ML samples per partition, so this makes a fit independent of the file layout and the cluster.
    """
    n_shards = n_shards or resolve_shard_count(df.sparkSession, df.count())
    return df.repartition(n_shards, *STORE_KEY).sortWithinPartitions(
        xxhash64(*STORE_KEY)
    )


def _with_random_order(matrix: Series, seed: int) -> Series:
    return matrix.regrouped(
        matrix.rows.withColumn("_draw", _draw(seed)), order=["_draw", "ts"]
    )


def with_exact_split(
    matrix: Series, seed: int = SEED, test_share: float = TEST_FRACTION
) -> Series:
    """Add a random per-group rank `draw_no`, and `split` with exactly `test_share` (rounded up) as `test`."""
    ranked = _with_random_order(matrix, seed).numbered("draw_no").rows.drop("_draw")
    split = when(col("draw_no") <= held_out_size(test_share), "test").otherwise("train")
    return matrix.holding(ranked.withColumn("split", split))


def split_by_time(history: Series) -> DataFrame:
    """Split chronologically without leakage: the last 20% is `test`, and nulls are imputed from `train` medians only.

    The rows just before the test set are marked `gap`, because their labels overlap the test period.
    """
    matrix = _expand_by_horizon(_filter_trainable(with_labels(history)), HORIZONS)
    labelled = matrix.where("label_source = 'target'").numbered("_row_no")
    rows_until_test = col("n_labelled") - held_out_size() - col("_row_no")
    split = (
        when(rows_until_test < 0, "test")
        .when(rows_until_test < MIN_ROWS_TO_SHIFT_TARGETS - 1, "gap")
        .otherwise("train")
    )
    imputed = _impute_features(
        labelled.with_columns({"split": split}), among="split = 'train'"
    )
    return imputed.rows.select(*MODEL_KEY, "ts", "split", "label", *FEATURES)


def sample_for_explaining(
    history: Series, size: int = 100, oldest: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample per city and horizon from the `oldest` rows, prepared with their stored targets."""
    prepared = _expand_by_horizon(
        _impute_features(_with_label_counts(history.first(oldest, "_row_no"))), HORIZONS
    )
    sample = _with_random_order(prepared, seed).first(size, "_draw_no").rows
    n_prepared = col("n_labelled").cast("int").alias("n_prepared")
    return sample.select(
        *MODEL_KEY, "ts", n_prepared, "label_source", "label", *FALLBACK_FEATURES
    )


def fill_with_pooled_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.002
) -> DataFrame:
    """Impute nulls with approximate medians over all cities, falling back to 0, and count them in `n_filled`.

    The medians are computed eagerly, one literal per column, so a retried task cannot see different values.
    """
    medians = df.approxQuantile(list(columns), [0.5], relative_error)
    with_null_counts = df.select(
        *STORE_KEY, count_nulls(tuple(columns)).alias("n_filled"), *columns
    )
    return with_null_counts.fillna(
        {name: median[0] if median else 0.0 for name, median in zip(columns, medians)}
    )
