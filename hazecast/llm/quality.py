"""Learn quality scores from pairwise preferences with a Bradley-Terry model and threshold them at a corpus quantile.

A document's strength is a linear function of its text features. The probability that one document is preferred to
another is the logistic function of the difference in strength, so the weights minimise the logistic loss on the
feature differences of preference pairs. Strengths only define a ranking; the quality threshold is a quantile of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from hazecast.llm.batches import matrix_to_lists, lists_to_matrix, slice_by_bytes
from hazecast.llm.columns import cast_id, clean_text
from hazecast.llm.text_features import N_FEATURES, N_TEXT_STATS, text_features
from hazecast.models.shipping import register_pickle_by_value
from hazecast.settings import SEED
from hazecast.sources.workspace import materialized

register_pickle_by_value(__name__)

# Strengths are log-odds. Clipping and rounding them keeps the histogram of any corpus small and exact.
_MAX_STRENGTH = 100.0
_DECIMALS = 3

_MIN_FEATURE_SCALE = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Linear quality model. Features are clipped to the training range so length alone cannot dominate the score."""

    weights: np.ndarray
    lowest: np.ndarray
    centre: np.ndarray
    highest: np.ndarray

    def strength(self, text_column: str = "text") -> Column:
        """Return a score based only on the full text, where higher is better. Null is scored as empty text."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = (
                    text_features(texts[rows]).clip(self.lowest, self.highest)
                    for rows in slice_by_bytes(texts)
                )
                scores = [(chunk - self.centre) @ self.weights for chunk in features]
                yield pa.array(
                    np.concatenate(scores)
                    .clip(-_MAX_STRENGTH, _MAX_STRENGTH)
                    .round(_DECIMALS)
                )

        return arrow_udf(score_batches, "double")(clean_text(text_column))


def pairs_from_labels(
    labels: DataFrame, max_per_label: int = 5000, rivals: int = 4, seed: int = SEED
) -> DataFrame:
    """Build (`winner`, `loser`) preference pairs from rows of `doc_id` and a boolean `good`.

    Samples at most `max_per_label` documents per class and pairs each majority-class document with `rivals` from the
    other class. Null ids and labels are dropped, rows are deduplicated, and single-class input gives no pairs.
    """
    valid_labels = labels.select("doc_id", "good").dropna().distinct()
    hash_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    good, bad = (
        valid_labels.where(col("good") == label)
        .orderBy(*hash_order)
        .limit(max_per_label)
        for label in (True, False)
    )
    # These windows and the join only process the sampled documents.
    indexed = good.unionByName(bad).withColumns(
        {
            "place": row_number().over(Window.partitionBy("good").orderBy(*hash_order))
            - 1,
            "n": count("*").over(Window.partitionBy("good")),
        }
    )
    # Fill the same slots round-robin from each class, then shift the losers by one slot per round.
    indexed = indexed.withColumn("n_slots", F.max("n").over(Window.partitionBy()))
    slots = indexed.withColumn("slot", expr("explode(sequence(place, n_slots - 1, n))"))
    winners = slots.where("good").selectExpr("slot", "doc_id AS winner")
    losers = slots.where("NOT good").withColumn(
        "turn", explode(sequence(lit(1), lit(rivals)))
    )
    losers = losers.selectExpr("(slot + turn) % n_slots AS slot", "doc_id AS loser")
    return winners.join(losers, "slot").select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    pairs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_pairs: int = 20_000,
    l2_penalty: float = 0.002,
    seed: int = SEED,
) -> Ranker:
    """Fit a ranker on the full texts of at most `max_pairs` (`winner`, `loser`) id pairs, sampled by hash.

    Pairs with a null or unknown id are dropped. Duplicate and contradictory pairs are kept. If an id has several
    texts, the first in binary order is used. With no valid pairs, all documents get the same strength.
    """
    sampled_pairs = pairs.select(
        cast_id("winner").alias("winner"), cast_id("loser").alias("loser")
    ).dropna()
    sampled_pairs = sampled_pairs.orderBy(
        xxhash64("winner", "loser", lit(seed)), "winner", "loser"
    ).limit(max_pairs)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            features = matrix_to_lists(text_features(chunk["text"]).astype(np.float32))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

    with materialized(sampled_pairs, "preferences") as sampled_pairs:
        ids = sampled_pairs.select(explode(array("winner", "loser")).alias("doc_id"))
        texts = docs.select(
            cast_id(id_column).alias("doc_id"), clean_text(text_column).alias("text")
        )
        texts = (
            texts.join(broadcast(ids), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        feature_table = (
            texts.mapInArrow(extract_features, "doc_id BIGINT, features ARRAY<FLOAT>")
            .toArrow()
            .sort_by("doc_id")
        )
        pair_ids = np.array(sorted(sampled_pairs.collect()), np.int64).reshape(-1, 2)

    known_ids = feature_table["doc_id"].to_numpy()
    winners, losers = np.searchsorted(
        known_ids, pair_ids[np.isin(pair_ids, known_ids).all(axis=1)]
    ).T
    if not len(winners):
        return Ranker(*np.zeros((4, N_FEATURES)))
    features = lists_to_matrix(feature_table["features"]).astype(np.float64)
    # The bag-of-words vector has unit norm and is not rescaled, so its many weights are regularised more strongly.
    scale = np.ones(N_FEATURES)
    scale[:N_TEXT_STATS] = np.maximum(
        features[:, :N_TEXT_STATS].std(axis=0), _MIN_FEATURE_SCALE
    )
    weights = fit_bradley_terry(
        (features[winners] - features[losers]) / scale, l2_penalty
    )
    return Ranker(
        weights / scale,
        features.min(axis=0),
        features.mean(axis=0),
        features.max(axis=0),
    )


def fit_bradley_terry(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise the L2-regularised mean logistic loss of winner-minus-loser rows using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + l2_penalty / 2 * weights @ weights
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    for _ in range(_NEWTON_STEPS):
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - p_error @ differences / n_pairs
        if np.abs(gradient).max() < 1e-8:
            break
        hessian = (
            l2_penalty * np.eye(n_features)
            + (differences.T * (p_error * (1 - p_error))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1, 0.01)), key=loss
        )
    return weights


@dataclass(frozen=True)
class Distribution:
    """Histogram of a corpus: distinct strengths in ascending order, with their document counts."""

    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, scored_df: DataFrame) -> "Distribution":
        histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
        return cls(histogram["strength"].to_numpy(), histogram["count"].to_numpy())

    def share_below(self, strength: float) -> float:
        return float(
            self.counts[self.strengths < strength].sum() / max(self.counts.sum(), 1)
        )

    def quantile(self, fraction: float) -> float:
        """Return a threshold between strengths with at most `fraction` of documents below it. Ties all stay above."""
        n_below = np.searchsorted(
            np.cumsum(self.counts) / max(self.counts.sum(), 1), fraction, side="right"
        )
        return float(_candidate_thresholds(self.strengths)[n_below])


def _candidate_thresholds(strengths: np.ndarray) -> np.ndarray:
    """Return the midpoints of ascending `strengths`, plus one threshold below and one above their range."""
    padded = (
        np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
        if len(strengths)
        else np.zeros(2)
    )
    return (padded[:-1] + padded[1:]) / 2


def estimate_drop_fraction(
    scored_df: DataFrame,
    distribution: Distribution,
    labels: DataFrame,
    min_chance: float = 0.5,
) -> float:
    """Return the fraction of the corpus below the threshold that best fits all `labels` (`doc_id`, `good`).

    False positives and negatives are weighted to keep documents that are good with probability at least `min_chance`.
    Returns 0 if there are no labels.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("good").cast("double")).alias("good"))
        .dropna()
    )
    counts = (
        scored_df.join(mean_labels, "doc_id")
        .groupBy("strength")
        .agg(F.sum("good").alias("good"), count("*").alias("n"))
    )
    counts = counts.toArrow().sort_by("strength")
    drop_costs = np.cumsum(
        [0, *(counts["good"].to_numpy() - min_chance * counts["n"].to_numpy())]
    )
    best_index = drop_costs.argmin()
    return (
        distribution.share_below(
            _candidate_thresholds(counts["strength"].to_numpy())[best_index]
        )
        if best_index
        else 0.0
    )


def score_documents(
    docs: DataFrame,
    ranker: Ranker,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `strength` for every row, including duplicates and nulls. Other columns are ignored."""
    return docs.select(
        cast_id(id_column).alias("doc_id"),
        ranker.strength(text_column).alias("strength"),
    )


def drop_lowest_scoring(
    docs: DataFrame, ranker: Ranker, fraction: float, text_column: str = "text"
) -> DataFrame:
    """Drop the lowest-scoring `fraction` of `docs`, keeping all columns. Texts are scored twice and never shuffled.

    Documents tied at the threshold, including duplicates, are all kept. Null is scored as empty text,
    and empty input gives an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share to drop must lie between 0 and 1.")
    strength = ranker.strength(text_column)
    return docs.where(
        strength
        > Distribution.of(docs.select(strength.alias("strength"))).quantile(fraction)
    )


def quality_probability(threshold: float, min_chance: float = 0.5) -> Column:
    """Convert `strength` to a probability, calibrated so that a document at `threshold` scores `min_chance`."""
    return 1 / (1 + (1 - min_chance) / min_chance * exp(threshold - col("strength")))
