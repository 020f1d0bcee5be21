"""Language identification by the character model with the lowest cross-entropy, subject to a rejection threshold.

Thresholds are calibrated per language on texts held out from the calibration models. Each is the midpoint between
their cross-entropy under the correct language and under the runner-up, which approximates an unknown language.
A threshold is raised if it would exceed the allowed false rejection rate.

Models are not pruned. Small models are broadcast in full. For larger ones, only frequent n-grams are broadcast and
rare ones are looked up with a join, which gives identical predictions. Scoring never shuffles the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    percentile,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from hazecast.llm.batches import lists_to_matrix, releasing_memory, slice_by_bytes
from hazecast.llm.columns import clean_text
from hazecast.llm.joins import MAX_TEXT_JOIN_KEYS, lookup_join
from hazecast.llm.kneser_ney import (
    SYMBOLS_AT_ONCE,
    CharacterModel,
    StoredModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from hazecast.llm.stored_scoring import stored_cross_entropies
from hazecast.models.shipping import broadcast, register_pickle_by_value
from hazecast.sources.workspace import (
    WIDE_ROW_WRITE_OPTIONS,
    intermediate_tables,
    materialize,
)

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_VERDICT = "lang STRING, score DOUBLE, cross_entropy DOUBLE, runner_up DOUBLE, rejected BOOLEAN"

# One fold is held out for calibration. Folds are assigned by content hash, so duplicates are held out together.
_CALIBRATION_FOLDS = 10

_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model and a rejection threshold (maximum bits per symbol) for each language, sorted by name."""

    models: dict[str, CharacterModel] | dict[str, StoredModel]
    limits: dict[str, float]
    order: int

    @property
    def is_stored(self) -> bool:
        return any(isinstance(model, StoredModel) for model in self.models.values())

    def _require_collected(self) -> None:
        if self.is_stored:
            raise ValueError(
                "Models with more than max_entries n-grams stay in a table. Use with_verdicts."
            )

    def judge(self, texts: list[str]) -> pa.StructArray:
        self._require_collected()
        return self._decide(
            *cross_entropies(list(self.models.values()), texts, self.order)
        )

    def _decide(self, entropies: np.ndarray, n_symbols: np.ndarray) -> pa.StructArray:
        # A uniform distribution is the fallback runner-up, and the only candidate when there are no models.
        uniform_entropy = np.log2(
            max((model.alphabet_size for model in self.models.values()), default=1)
        )
        entropies = np.column_stack(
            [entropies, np.full(len(entropies), uniform_entropy)]
        )
        best_index = entropies[:, : max(1, len(self.models))].argmin(axis=1)
        best_entropy = entropies[np.arange(len(entropies)), best_index]
        other_entropies = np.where(
            np.arange(entropies.shape[1]) == best_index[:, None], np.inf, entropies
        )

        # Symbols within a text are highly correlated, so evidence scales only with the square root of their count.
        evidence = (other_entropies - best_entropy[:, None]) * np.sqrt(n_symbols + 1)[
            :, None
        ]
        odds_against = np.exp2(-evidence.clip(min=-100)).sum(axis=1)
        names = np.array([*self.models, UNDETERMINED], object)
        thresholds = np.array([self.limits.get(name, np.inf) for name in names])
        is_unknown = (n_symbols == 0) | (not self.models)
        fields = {
            "lang": pa.array(
                np.where(is_unknown, UNDETERMINED, names[best_index]), pa.string()
            ),
            "score": np.where(is_unknown, 0, 1 / (1 + odds_against)),
            "cross_entropy": pa.array(best_entropy, mask=is_unknown),
            "runner_up": pa.array(other_entropies.min(axis=1), mask=is_unknown),
            "rejected": (n_symbols == 0) | (best_entropy > thresholds[best_index]),
        }
        return pa.record_batch(fields).to_struct_array()

    def verdict(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return a struct of `lang`, `score` (0 to 1), `cross_entropy`, the `runner_up` cross-entropy and `rejected`.

        Texts are never truncated. Null texts and texts without letters are labeled `und` and rejected. All others
        get a trained language, even if rejected, with ties broken by name. If no language was trained, every text
        is `und` and only those without letters are rejected.

        Requires models collected to the driver. Use `with_verdicts` for models of any size.
        """
        self._require_collected()
        # The broadcast size is bounded by `max_entries`.
        identifier_bc = broadcast(spark, self)

        @releasing_memory
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = (
                    texts[row_slice].to_pylist()
                    for row_slice in slice_by_bytes(texts, SYMBOLS_AT_ONCE)
                )
                yield pa.concat_arrays(
                    [identifier_bc.value.judge(chunk) for chunk in chunks]
                )

        return arrow_udf(identify, _VERDICT)(clean_text(text_column))

    def with_verdicts(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return each row of `docs` as a `row` struct, with its language prediction in `verdict`."""
        row = struct("*").alias("row")
        if not self.is_stored:
            return docs.select(
                row, self.verdict(docs.sparkSession, text_column).alias("verdict")
            )
        key = unhex(sha2(clean_text(text_column), 256)).alias("key")
        predictions = self._joined_verdicts(
            docs.select(key, clean_text(text_column).alias("text"))
        )
        joined = lookup_join(
            docs.select(key, row),
            predictions,
            "key",
            load="n_rows",
            room=MAX_TEXT_JOIN_KEYS,
        )
        return joined.select("row", "verdict")

    def _joined_verdicts(self, texts: DataFrame) -> DataFrame:
        """Return a materialized table with the `verdict` and `n_rows` for each distinct `key` and `text`."""
        frequent_identifier = replace(
            self, models={name: model.frequent for name, model in self.models.items()}
        )
        # The broadcast size is bounded by `max_entries`.
        identifier_bc = broadcast(texts.sparkSession, frequent_identifier)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                predictions = identifier_bc.value._decide(
                    lists_to_matrix(batch["entropies"]), batch["n_symbols"].to_numpy()
                )
                yield batch.select(["key"]).append_column("verdict", predictions)

        with intermediate_tables(
            "language-blocks", WIDE_ROW_WRITE_OPTIONS
        ) as write_table:
            scored = stored_cross_entropies(
                list(self.models.values()), texts, self.order, _BLOCK_BYTES, write_table
            )
            predictions = scored.mapInArrow(
                predict_batches, f"key BINARY, verdict STRUCT<{_VERDICT}>"
            ).groupBy("key")
            predictions = predictions.agg(
                count("*").alias("n_rows"), first("verdict").alias("verdict")
            )
            return materialize(predictions, "language-verdicts")


def train_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    order: int = 4,
    max_entries: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of every labeled row.

    Rows without a label or without letters are ignored, as are other columns. Duplicate rows count each time, and
    empty input gives an identifier with no languages. No n-grams are pruned: `max_entries` only limits how many
    are collected and broadcast, and does not affect predictions.
    """
    texts = docs.select(
        col(lang_column).cast("string").alias("lang"),
        clean_text(text_column).alias("text"),
    )
    texts = texts.where("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in texts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang_column} has more than {MAX_LANGUAGES} values, so it does not name languages."
        )
    if not languages:
        return LanguageIdentifier({}, {}, order)

    # Corpus 2n is language n's training split. Corpus 2n + 1 starts as its holdout split and then covers both.
    is_holdout = xxhash64("text") % _CALIBRATION_FOLDS == 0
    corpus = 2 * (array_position(lit(languages), col("lang")) - 1) + is_holdout.cast(
        "int"
    )
    with intermediate_tables("language-models") as write_table:
        counts = count_ngrams(texts.withColumn("corpus", corpus.cast("int")), order)
        counts = counts.withColumn(
            "corpus", explode(expr("sequence(corpus, corpus | 1)"))
        )
        models = estimate_models(counts, order, max_entries, write_table)

    def build_identifier(parity: int) -> LanguageIdentifier:
        lang_models = {
            name: models[2 * n + parity]
            for n, name in enumerate(languages)
            if 2 * n + parity in models
        }
        return LanguageIdentifier(lang_models, {}, order)

    return replace(
        build_identifier(1),
        limits=_calibrate_thresholds(
            build_identifier(0), texts.where(is_holdout), false_rejection_rate
        ),
    )


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    """Compute per-language thresholds from correctly classified holdout texts. Languages without any reject nothing."""
    predictions = identifier.with_verdicts(holdout).selectExpr(
        "row.lang AS label", "verdict"
    )

    def quantile(field: str, fraction: float) -> Column:
        # Round to limit the number of distinct values the exact percentile holds in memory.
        value_if_correct = when(
            col("label") == col("verdict.lang"), F.round(f"verdict.{field}", 2)
        )
        return percentile(value_if_correct, fraction)

    midpoint = (quantile("cross_entropy", 0.5) + quantile("runner_up", 0.5)) / 2
    thresholds = predictions.groupBy("label").agg(
        greatest(midpoint, quantile("cross_entropy", 1 - false_rejection_rate) + 0.01)
    )
    return {
        language: threshold
        for language, threshold in thresholds.collect()
        if threshold is not None
    }


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Drop rows of `docs` whose text the identifier rejects, preserving all columns and duplicate rows."""
    return (
        identifier.with_verdicts(docs, text_column)
        .where("NOT verdict.rejected")
        .select("row.*")
    )
