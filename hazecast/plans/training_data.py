"""Label generation, training matrices, train/test splits and sampling."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import diagnostics, labels, training_data
from hazecast.operators.crowding import task_count_for
from hazecast.operators.history import city_histories, pooled_rows
from hazecast.operators.training_data import MATRIX_COLUMNS, MODEL_KEY, TRAINING_COLUMNS
from hazecast.schemas import POLLUTANTS, STORE_KEY, TARGETS, WEATHER_COLUMNS
from hazecast.sources.tables import Tables


def rolling_mean_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean AQI over a trailing 24-row window."""
    return city_histories(Tables(spark, data_dir).feature_store, ["us_aqi"]).apply(
        labels.rolling_mean
    )


def shifted_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training labels as the mean AQI over 24-row windows starting 24, 48 and 72 rows ahead."""
    histories = city_histories(
        Tables(spark, data_dir).feature_store, ["us_aqi", *TARGETS]
    )
    return histories.map(labels.with_shifted_targets).rows.select(
        *STORE_KEY, "recomputed", *TARGETS
    )


def shifted_targets_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training labels over time-based windows, which gaps and off-hour rows cannot shift."""
    store = Tables(spark, data_dir).feature_store
    # Each narrow row expands into five wider ones, so partitions sized by bytes would hold too many rows.
    return city_histories(store, ["us_aqi"], task_count_for(store)).apply(
        labels.targets_by_time
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed features and a label for each city, horizon and timestamp."""
    return training_data.training_matrix(
        Tables(spark, data_dir).feature_store
    ).rows.select(*MATRIX_COLUMNS)


def target_variance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label variance per city and horizon and flag constant labels."""
    return diagnostics.label_variance(training_matrix(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the training matrix."""
    return training_data.with_random_split(training_matrix(spark, data_dir)).select(
        *MODEL_KEY, "ts", "label", "split"
    )


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chronologically, with a gap and train-only median imputation to prevent test data leakage."""
    return city_histories(
        Tables(spark, data_dir).feature_store, TRAINING_COLUMNS
    ).apply(training_data.split_by_time)


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 100 prepared rows per city and horizon for model explanation."""
    histories = city_histories(Tables(spark, data_dir).feature_store, TRAINING_COLUMNS)
    return histories.apply(training_data.sample_for_explaining)


def approx_pooled_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather and pollutant values with approximate medians across all cities."""
    pooled_df = pooled_rows(Tables(spark, data_dir).feature_store)
    return training_data.fill_with_pooled_medians(
        pooled_df, [*WEATHER_COLUMNS, *POLLUTANTS]
    )
