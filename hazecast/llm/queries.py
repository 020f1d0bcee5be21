"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline

from hazecast.llm import quality
from hazecast.llm.chat import format_conversations
from hazecast.llm.exact_dedup import find_exact_duplicates
from hazecast.llm.language_id import train_language_identifier
from hazecast.llm.main_text import extract_main_text
from hazecast.llm.mixing import plan_mix, cyclic_weights, count_sampled_words
from hazecast.llm.near_dedup import find_near_duplicates
from hazecast.llm.neighbours import search
from hazecast.llm.odd_sketch import Similarity
from hazecast.llm.packing import Limits, pack_examples
from hazecast.llm.pseudonyms import pseudonymize
from hazecast.llm.vector_dedup import Closeness, find_near_vectors
from hazecast.llm.vector_index import build_index
from hazecast.sources.workspace import materialize

log = logging.getLogger(__name__)

MIX_CONFIG = {"weighting": cyclic_weights((5, 2, 1)), "budget": 1.5, "max_epochs": 2}
SEQUENCE_LIMITS = Limits(tokens=1024, segments=64, loss_tokens=1024, max_gap=8)
MIN_QUALITY = 0.3

# Spark redacts config values whose key contains "secret". The fallback is public and offers no protection.
SECRET_SETTING = "spark.hazecast.pseudonyms.secret"
DEMONSTRATION_SECRET = "for demonstrations only"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, or false if it is null."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), Similarity(threshold=0.85)
    ).drop("text_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed 1,024-token sequences and a checksum of its token ids."""
    sequences = pack_examples(
        read(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_LIMITS
    )
    return sequences.select("sequence_id", "token_ids", inline("segments")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(token_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with cyclic source weights 5, 2, 1 and a budget of 150% of the corpus."""
    return count_sampled_words(
        plan_mix(read(spark, data_dir, "documents"), **MIX_CONFIG)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    groups = find_exact_duplicates(read(spark, data_dir, "documents"), keep="largest")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1. Labels for a fifth of the documents are held out for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    labels = (
        read(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality = 1 AS good")
    )
    ranker = quality.fit_ranker(docs, quality.pairs_from_labels(labels))
    scored_df = materialize(quality.score_documents(docs, ranker), "strengths")
    distribution = quality.Distribution.of(scored_df)
    threshold = distribution.quantile(
        quality.estimate_drop_fraction(scored_df, distribution, labels, MIN_QUALITY)
    )
    score = quality.quality_probability(threshold, MIN_QUALITY)
    predicted = (score >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, excluding snapshots of longer conversations."""
    return format_conversations(read(spark, data_dir, "conversations"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    identifier = train_language_identifier(docs.where(~held_out))
    predictions = identifier.with_verdicts(docs.select("doc_id", "text")).select(
        "row.doc_id", "verdict.*"
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal identifiers in each document, using the secret from the session config."""
    if not (secret := spark.conf.get(SECRET_SETTING, None)):
        log.warning(
            "%s is not set, so anyone can turn these pseudonyms back.", SECRET_SETTING
        )
    return pseudonymize(
        read(spark, data_dir, "documents"), secret or DEMONSTRATION_SECRET
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate cluster at a cosine similarity threshold of 0.9."""
    return find_near_vectors(
        read(spark, data_dir, "embeddings"), Closeness(cosine=0.9)
    ).drop("vector_key")
