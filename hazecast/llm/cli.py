"""One corpus operator per command, from a Parquet table to a new one, so that a scheduler can chain them."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.llm.batches import use_small_batches
from hazecast.llm.chat import format_conversations
from hazecast.llm.exact_dedup import drop_exact_duplicates
from hazecast.llm.language_id import drop_rejected, train_language_identifier
from hazecast.llm.main_text import extract_main_text
from hazecast.llm.mixing import fixed_weights, mix_sources
from hazecast.llm.near_dedup import drop_near_duplicates
from hazecast.llm.neighbours import search
from hazecast.llm.odd_sketch import Similarity
from hazecast.llm.packing import Limits, pack_examples
from hazecast.llm.periodic_runs import MIN_WORDS, collapse_periodic_runs
from hazecast.llm.pseudonyms import rewrite_identifiers
from hazecast.llm.quality import drop_lowest_scoring, fit_ranker
from hazecast.llm.queries import SECRET_SETTING
from hazecast.llm.vector_dedup import Closeness, drop_near_vectors
from hazecast.llm.vector_index import build_index
from hazecast.llm.whitening import fit_whitening, whiten
from hazecast.session import build_session
from hazecast.sources import filesystem

Options = argparse.Namespace


def extract_text(pages: DataFrame, options: Options) -> DataFrame:
    """Turn pages (page_id, url, html) into documents of their main text."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def keep_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Keep the documents that are in one of the languages of the examples."""
    examples = (
        docs.sparkSession.read.parquet(options.examples) if options.examples else docs
    )
    return drop_rejected(docs, train_language_identifier(examples))


def drop_copies(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs, options.keep)


def drop_near_copies(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(
        docs, Similarity(options.threshold, options.shingle_words)
    )


def collapse_loops(docs: DataFrame, options: Options) -> DataFrame:
    """Cut every stretch of words that repeat back to back down to one period. All other columns stay as they are."""
    return collapse_periodic_runs(docs, options.min_words)


def keep_best(docs: DataFrame, options: Options) -> DataFrame:
    """Learn quality from preferences between some of the documents, and drop the weakest."""
    ranker = fit_ranker(docs, docs.sparkSession.read.parquet(options.preferences))
    return drop_lowest_scoring(docs, ranker, options.drop_share)


def pseudonymize(docs: DataFrame, options: Options) -> DataFrame:
    """Replace the personal identifiers in each text. All other columns stay as they are."""
    secret = docs.sparkSession.conf.get(SECRET_SETTING, None)
    if not secret:
        raise SystemExit(f"Set {SECRET_SETTING}, best in the properties file.")
    return docs.withColumn(
        "text",
        rewrite_identifiers(col("text"), secret, restore=options.restore)["text"],
    )


def format_chats(turns: DataFrame, options: Options) -> DataFrame:
    """Render logged turns (conv_id, turn, role, text) as ChatML, without snapshots of longer conversations."""
    return format_conversations(turns)


def find_neighbours(vectors: DataFrame, options: Options) -> DataFrame:
    """Find the vectors (vec_id, embedding) that have the largest inner products with each query."""
    queries = vectors.sparkSession.read.parquet(options.queries)
    return search(build_index(vectors), queries, options.k, recall=options.recall)


def drop_near_embeddings(vectors: DataFrame, options: Options) -> DataFrame:
    """Keep one row (vec_id, embedding) of each group of vectors that point nearly the same way."""
    return drop_near_vectors(vectors, Closeness(options.cosine, options.miss))


def whiten_embeddings(vectors: DataFrame, options: Options) -> DataFrame:
    """Replace each embedding by its leading principal components, uncorrelated and of variance 1."""
    fitted = (
        vectors.sparkSession.read.parquet(options.fit_on) if options.fit_on else vectors
    )
    return whiten(
        vectors, fit_whitening(fitted, options.components), output_column="embedding"
    )


def mix(docs: DataFrame, options: Options) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    return mix_sources(
        docs, fixed_weights(dict(options.weights)), options.budget, options.max_epochs
    )


def pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    limits = Limits(
        options.tokens,
        options.segments,
        options.loss_tokens or options.tokens,
        options.max_gap,
    )
    return pack_examples(
        docs,
        options.tokenizer,
        limits,
        options.end_id,
        prompt_column=options.prompt_column,
    )


def _weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m hazecast.llm", description="Documents are rows of doc_id and text."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[DataFrame, Options], DataFrame]) -> Callable:
        own = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.add_argument("input", help="Parquet table to read")
        own.add_argument("output", help="folder to write, which must not exist yet")
        own.set_defaults(run=run)
        return own.add_argument

    command(extract_text)
    command(format_chats)
    command(keep_languages)(
        "--examples", help="table of text and lang (default: the input)"
    )
    command(drop_copies)(
        "--keep",
        choices=("smallest", "largest"),
        default="smallest",
        help="which id stays",
    )
    command(pseudonymize)("--restore", action="store_true", help="turn pseudonyms back")
    command(collapse_loops)(
        "--min-words", type=int, default=MIN_WORDS, help="shorter repetitions stay"
    )

    option = command(drop_near_copies)
    option(
        "--threshold",
        type=float,
        default=Similarity.threshold,
        help="least Jaccard similarity of a link",
    )
    option(
        "--shingle-words",
        type=int,
        default=Similarity.shingle_words,
        help="words per shingle",
    )

    option = command(keep_best)
    option("--preferences", required=True, help="table of winner and loser ids")
    option(
        "--drop-share",
        type=float,
        required=True,
        help="share of the documents to drop, at most",
    )

    option = command(find_neighbours)
    option("--queries", required=True, help="table of vec_id and embedding")
    option("-k", type=int, default=20, help="neighbours per query")
    option(
        "--recall",
        type=float,
        default=0.97,
        help="share of the true neighbours to aim for",
    )

    option = command(drop_near_embeddings)
    option(
        "--cosine", type=float, default=Closeness.cosine, help="least cosine of a link"
    )
    option(
        "--miss",
        type=float,
        default=Closeness.miss,
        help="chance to miss a pair exactly at that cosine",
    )

    option = command(whiten_embeddings)
    option(
        "--components", type=int, required=True, help="length of the whitened vectors"
    )
    option(
        "--fit-on",
        help="table of embeddings that gives the mean and the components (default: the input)",
    )

    option = command(mix)
    option(
        "--weights",
        type=_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
        help="other sources go",
    )
    option(
        "--budget",
        type=float,
        default=1.0,
        help="words to take, as a multiple of all words",
    )
    option("--max-epochs", type=int, default=2, help="most copies of a document")

    option = command(pack)
    option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    option("--end-id", type=int, required=True, help="token that ends each document")
    option("--tokens", type=int, default=Limits.tokens, help="most tokens per sequence")
    option(
        "--segments", type=int, default=Limits.segments, help="most pieces per sequence"
    )
    option(
        "--loss-tokens",
        type=int,
        help="most loss-bearing tokens per sequence (default: all)",
    )
    option(
        "--max-gap",
        type=int,
        help="cut documents to fill larger gaps (default: cut only overlong ones)",
    )
    option("--prompt-column", help="column that precedes the text and bears no loss")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session()
    if not filesystem.exists(spark, options.input):
        raise SystemExit(f"There is no table {options.input}")
    # Most of the work is done before the write would notice this.
    if filesystem.exists(spark, options.output):
        raise SystemExit(
            f"{options.output} exists already, and nothing is overwritten."
        )
    use_small_batches(spark)
    options.run(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )
