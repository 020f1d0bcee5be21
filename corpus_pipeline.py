"""Corpus pipeline from raw documents to training sequences: language filter, exact and near dedup, mixing, packing.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last
return rows from their input, with the same schema.

Stages never truncate text and return an empty DataFrame for empty input. Extra columns never affect the
result and pass through unchanged, whatever their names. Each stage documents its handling of nulls and duplicate rows.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from hazecast.llm.batches import use_small_batches
from hazecast.llm.exact_dedup import drop_exact_duplicates
from hazecast.llm.language_id import drop_rejected, train_language_identifier
from hazecast.llm.mixing import mix_sources
from hazecast.llm.near_dedup import drop_near_duplicates
from hazecast.llm.odd_sketch import Similarity
from hazecast.llm.packing import pack_examples
from hazecast.llm.queries import MIX_CONFIG, SEQUENCE_LIMITS, read, tokenizer_file
from hazecast.sources.workspace import materialize, materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop texts that match no known language.

    Null, empty and letterless texts are dropped. Unlabelled rows are excluded from training but still filtered.
    On a tie, the text is kept if the alphabetically first language accepts it. Duplicate rows and null ids are kept.
    """
    use_small_batches(spark)
    return drop_rejected(docs, train_language_identifier(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id.

    Null text is treated as empty. Duplicate rows collapse to one, and a null id is kept only if no duplicate has an id.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near duplicates (five-word shingle similarity >= 0.8).

    Rows with a null id, null text or no words never match other documents. Duplicate rows collapse to one.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(threshold=0.8, shingle_words=5))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id.

    Null sources and ids are treated as ordinary values. Null or wordless texts are never sampled. Duplicate rows each
    count towards their source's size, and ties are broken by a hash of id and text, so the result is deterministic.
    """
    return mix_sources(docs, **MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 token ids, returning one row per sequence with its chunks.

    Null or empty text yields only the end token. Duplicate rows are each packed, null ids are preserved, and ties
    for the best fit go to the earlier chunk.
    """
    use_small_batches(spark)
    return pack_examples(docs, tokenizer_file(), SEQUENCE_LIMITS)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared folder, and deleted once the next has been written.
    """
    docs, (*filters, (last_name, last_stage)) = read(spark, sf_dir, "documents"), STAGES
    with ExitStack() as stack:
        for name, stage in filters:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
