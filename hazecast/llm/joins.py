"""Skew-aware joins for data in which a single key accounts for a large share of the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hazecast.llm.columns import cast_id, text_key
from hazecast.sources.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.hazecast.maxBroadcastRows"

# Broadcasting up to this many narrow rows is worthwhile when it avoids shuffling full texts.
MAX_TEXT_JOIN_KEYS = 1_000_000
# Other joins only need to broadcast the hot keys that would skew the shuffle.
MAX_HOT_KEYS = 16_384

_REPEAT_CHUNK_SIZE = 4096


def get_broadcast_limit(spark: SparkSession, room: int) -> int:
    """Return the maximum number of rows to broadcast: `room`, capped by the session setting."""
    return max(1, min(room, int(spark.conf.get(BROADCAST_ROWS_SETTING, str(room)))))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    load: str | None = None,
    room: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner or left join to a materialized `lookup_df` with one row per key, broadcasting at most `room` rows.

    If `lookup_df` is larger, only hot keys (those with more than 1/`room` of all rows) are broadcast and skip the
    shuffle. `load` names the lookup column holding each key's row count; if omitted, counts are computed from `df`.
    """
    room = get_broadcast_limit(df.sparkSession, room)
    if lookup_df.count() <= room:
        return df.join(broadcast(lookup_df), key, how)

    key_counts = (
        lookup_df.select(key, col(load).alias("count"))
        if load
        else df.groupBy(key).count()
    )
    total_rows, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_rows or max_count <= total_rows / room:
        return df.join(lookup_df, key, how)
    hot_keys = materialize(
        key_counts.where(col("count") > total_rows / room).select(key), "busy-keys"
    )
    hot_df = df.join(broadcast(hot_keys), key).join(
        broadcast(lookup_df.join(broadcast(hot_keys), key)), key, how
    )
    return hot_df.unionByName(
        df.join(broadcast(hot_keys), key, "left_anti").join(lookup_df, key, how)
    )


def repeat_rows(
    df: DataFrame, count_column: str, index_column: str = "repeat"
) -> DataFrame:
    """Repeat each row `count_column` times with a zero-based index, exploding in chunks to bound array size."""
    n_copies = col(count_column).cast("long")
    starts = sequence(lit(0).cast("long"), n_copies - 1, lit(_REPEAT_CHUNK_SIZE))
    indices = sequence(
        col(index_column), least(col(index_column) + _REPEAT_CHUNK_SIZE, n_copies) - 1
    )
    return (
        df.where(n_copies > 0)
        .withColumn(index_column, explode(starts))
        .withColumn(index_column, explode(indices))
    )


def apply_copy_counts(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Drop or replicate rows of `docs` to match `copy_counts`, preserving all columns.

    `copy_counts` has one row per `key`, with its input row count (`n_rows`) and total output row count (`copies`).
    Unlisted keys pass through unchanged. When rows share a key, the row to copy is chosen deterministically.
    """
    changes = copy_counts.where("copies != n_rows").select("key", "n_rows", "copies")
    changes = materialize(changes, "changed-rows")
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    joined = lookup_join(
        keyed, changes, "key", "left", load="n_rows", room=MAX_TEXT_JOIN_KEYS
    )
    selected = joined.where("n_rows IS NULL OR n_rows = 1").selectExpr(
        "row", "coalesce(copies, 1) AS copies"
    )

    duplicates = changes.where("n_rows > 1 AND copies > 0")
    if not duplicates.isEmpty():
        grouped = lookup_join(
            keyed, duplicates, "key", load="n_rows", room=MAX_TEXT_JOIN_KEYS
        ).groupBy("key", "copies")
        selected = selected.unionByName(
            grouped.agg(min_by("row", xxhash64(to_json("row"))).alias("row")).drop(
                "key"
            )
        )
    return repeat_rows(selected, "copies").select("row.*")


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` and `text_key` are flagged as not `kept`, and deduplicate those kept."""
    copy_counts = keep_flags.groupBy(struct("doc_id", "text_key").alias("key")).agg(
        count("*").alias("n_rows"), F.max("kept").cast("long").alias("copies")
    )
    key = struct(
        cast_id(id_column).alias("doc_id"), text_key(text_column).alias("text_key")
    )
    return apply_copy_counts(docs, key, copy_counts)
