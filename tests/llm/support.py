"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import records, get_snapshot_path, table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row copies repeat n_rows size label kept keep_id digest text_key score verdict strength corpus part "
    "host shard tile bucket weight target id vector list query rank spans prompt conversation position "
    "filter filters node home norm count n_links component_id runs found n_words whitened"
).split()


def generate_text(
    n_words: int, seed: object, syllables: str = "ta ko ri me sul an ve dor ni pa gu el"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    """Build documents with sequential IDs and conflicting columns. Each row is a text or a dict of column overrides."""
    overrides = (row if isinstance(row, dict) else dict(text=row) for row in rows)
    return with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [dict(doc_id=i) | row for i, row in enumerate(overrides)],
        )
    )


def read_snapshot_table(name: str) -> list[dict]:
    return pq.read_table(f"{get_snapshot_path('sf0.01')}/{name}.parquet").to_pylist()


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row.values()) for row in records(df.select(*columns)))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
