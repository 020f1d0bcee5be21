"""Reports as CSV, JSON or Parquet. Republishing replaces a report: readers get its latest edition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.sources.editions import EditionFolders

TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# These options preserve commas, quotes, newlines and surrounding whitespace in city names on a round trip.
_OPTIONS = {
    "csv": {
        **TIME_OPTIONS,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": TIME_OPTIONS,
    "parquet": {},
}


def publish(
    df: DataFrame, folder: str, file_format: str, order: Sequence[str] = ()
) -> None:
    """Write a report. If `order` is given, reading the files in name order yields rows sorted by those columns."""
    output_df = df.orderBy(*order) if order else df
    EditionFolders(df.sparkSession, folder).publish(
        output_df.write.format(file_format).options(**_OPTIONS[file_format])
    )


def read(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    path = EditionFolders(spark, folder).latest()
    if path is None:
        raise FileNotFoundError(f"No complete report in {folder}")
    return (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_OPTIONS[file_format])
        .load(path)
    )
