"""The service's input tables: one Parquet file or folder per table, under a common data folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from hazecast import schemas


def _contains_doubles(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_doubles(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_doubles(field.dataType) for field in data_type)
    return isinstance(data_type, DoubleType)


def _finite_sql(expr: str, data_type: DataType) -> str:
    if not _contains_doubles(data_type):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, element -> {_finite_sql('element', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_finite_sql(f'{expr}.`{field.name}`', field.dataType)}"
            for field in data_type
        )
        return f"if({expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def with_finite_values(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, including in nested fields, so that operators only need to handle nulls."""
    return df.selectExpr(
        *(f"{_finite_sql(f'`{f.name}`', f.dataType)} AS `{f.name}`" for f in df.schema)
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return with_finite_values(spark.read.schema(schema).parquet(path))


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"STRUCT<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def filter_cities(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return df if cities is None else df.where(col("city").isin(list(cities)))


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<table>.parquet` with the table's declared schema, optionally filtered to `cities`."""

    spark: SparkSession
    folder: str
    cities: Sequence[str] | None = None

    def _read(self, name: str, schema: str) -> DataFrame:
        return filter_cities(
            read_table(self.spark, f"{self.folder}/{name}.parquet", schema), self.cities
        )

    @property
    def locations(self) -> DataFrame:
        """Location settings, one row per configured city."""
        return self._read("locations", schemas.LOCATIONS)

    @property
    def raw_payloads(self) -> DataFrame:
        """Landed JSON files, one row per delivery."""
        return self._read("raw_payloads", schemas.RAW_PAYLOADS)

    @property
    def columnar_fetches(self) -> DataFrame:
        """API calls to the provider that returns parallel arrays."""
        return self._read("columnar_fetches", schemas.COLUMNAR_FETCHES)

    @property
    def record_fetches(self) -> DataFrame:
        """API calls to the provider that returns lists of records."""
        return self._read("record_fetches", schemas.RECORD_FETCHES)

    @property
    def hourly_readings(self) -> DataFrame:
        """Decoded readings before cleaning."""
        return self._read("hourly_readings", schemas.HOURLY_READINGS)

    @property
    def feature_store(self) -> DataFrame:
        """Hourly feature rows, including superseded versions."""
        return self._read("feature_store", schemas.FEATURE_STORE)

    @property
    def feature_updates(self) -> DataFrame:
        """Pending partial updates to merge into the feature store."""
        return self._read("feature_updates", schemas.FEATURE_UPDATES)

    @property
    def model_registry(self) -> DataFrame:
        """The full history of registered models."""
        return self._read("model_registry", schemas.MODEL_REGISTRY)

    @property
    def holdout_scores(self) -> DataFrame:
        """Holdout set predictions from earlier training runs."""
        return self._read("holdout_scores", schemas.HOLDOUT_SCORES)

    @property
    def alert_log(self) -> DataFrame:
        """Hazardous alerts logged so far."""
        return self._read("alert_log", schemas.ALERT_LOG)
