"""Test helpers for building small tables, running reference SQL, and comparing results."""

import json
import os
import pkgutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast import plans, schemas
from hazecast.operators.crowding import GROUP_ROWS_SETTING
from hazecast.sources.tables import with_finite_values

START = datetime(2024, 3, 1, tzinfo=UTC)


def get_snapshot_path(name: str) -> str:
    """Return the directory of a generated snapshot, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def all_plans() -> list[tuple[Callable, str | None]]:
    """Return each public function in `hazecast.plans` with the reference SQL of the same name, or None."""
    pairs = []
    for module_info in pkgutil.iter_modules(plans.__path__):
        if not module_info.name.endswith("_sql"):
            module, sql_module = (
                import_module(f"{plans.__name__}.{module_info.name}{suffix}")
                for suffix in ("", "_sql")
            )
            for name, plan in vars(module).items():
                if getattr(
                    plan, "__module__", None
                ) == module.__name__ and not name.startswith("_"):
                    pairs.append((plan, getattr(sql_module, name.upper(), None)))
    return pairs


def hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


@contextmanager
def groups_limited_to(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily treat groups larger than `rows` as skewed.

    Also disable AQE partition coalescing, which would merge the small partitions back together.
    """
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(GROUP_ROWS_SETTING, rows)
    spark.conf.set(coalesce_key, False)
    try:
        yield
    finally:
        spark.conf.unset(GROUP_ROWS_SETTING)
        spark.conf.unset(coalesce_key)


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame, handling non-finite values as the source readers do. Omitted columns are null."""
    return with_finite_values(spark.createDataFrame(arrow_table(schema, rows), schema))


def locations(spark: SparkSession, *cities: dict) -> DataFrame:
    defaults = dict(
        lat=1.5,
        lon=2.5,
        tz="UTC",
        reference_aqi=96.0,
        calibrate=True,
        scale_1_5=False,
        prefer_columnar=True,
    )
    return table(spark, schemas.LOCATIONS, [defaults | city for city in cities])


def make_feature_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a feature store DataFrame. Rows default to city A and hourly timestamps."""
    filled_rows = [
        dict(row_id=i, city="A", ts=hour(i), written_at=START) | row
        for i, row in enumerate(rows)
    ]
    return table(spark, schemas.FEATURE_STORE, filled_rows)


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw payloads DataFrame. A dict `body` is serialized as multi-line JSON."""

    def build_row(index: int, row: dict) -> dict:
        body = (
            json.dumps(row["body"], indent=2)
            if isinstance(row["body"], dict)
            else row["body"]
        )
        return (
            dict(
                payload_id=index,
                city="A",
                file_name="raw_2024-03-01.json",
                fetched_at=hour(index),
            )
            | row
            | {"body": body}
        )

    return table(
        spark, schemas.RAW_PAYLOADS, [build_row(i, row) for i, row in enumerate(rows)]
    )


def records(rows: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the `order_by` columns, with timestamps in UTC."""
    collected = rows.toArrow()
    return (
        collected.sort_by([(column, "ascending") for column in order_by])
        if order_by
        else collected
    ).to_pylist()


def values(rows: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in records(rows, *order_by)]


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to a pandas DataFrame with a deterministic row order."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    utc_fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in rows.schema
    ]
    fields_floats_last = sorted(
        rows.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    return rows.cast(pa.schema(utc_fields)).sort_by(sort_keys).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types, rows and nulls match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def closed_form_ridge(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Return ridge weights and intercept for an L2 penalty of 1, using least squares with one extra row per weight."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    design = np.block(
        [[x, np.ones((len(x), 1))], [np.eye(x.shape[1]), np.zeros((x.shape[1], 1))]]
    )
    solution = np.linalg.lstsq(design, np.append(y, np.zeros(x.shape[1])))[0]
    return solution[:-1], solution[-1]


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))
