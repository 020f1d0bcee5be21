"""Test the Bradley-Terry fit against known strengths, and quality scores against held-out labels."""

import zlib

import numpy as np
import pytest

from hazecast.llm import quality, queries
from tests.llm.support import documents, read_snapshot_table, generate_text
from tests.support import records, get_snapshot_path, values


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(30_000, 3))
    first_wins = rng.random(30_000) < 1 / (1 + np.exp(-differences @ true_weights))
    weights = quality.fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), 1e-6
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_fit_matches_reference_gradient_descent():
    differences = np.random.default_rng(0).normal(0.3, size=(200, 4))
    weights = np.zeros(4)
    for _ in range(2000):
        weights += (differences / (1 + np.exp(differences @ weights))[:, None]).mean(
            axis=0
        ) - 0.01 * weights
    assert quality.fit_bradley_terry(differences, 0.01) == pytest.approx(
        weights, abs=1e-6
    )


def test_threshold_minimizes_misclassification_cost(spark):
    rng = np.random.default_rng(0)
    strengths = rng.normal(size=300).round(1)
    is_good = strengths + rng.normal(size=300) > 0
    scored_df = spark.createDataFrame(
        enumerate(strengths.tolist()), "doc_id LONG, strength DOUBLE"
    )
    labels_df = spark.createDataFrame(
        enumerate(is_good.tolist()), "doc_id LONG, good BOOLEAN"
    )
    distribution = quality.Distribution.of(scored_df)

    def cost(threshold: float) -> float:
        return 0.7 * sum(is_good & (strengths < threshold)) + 0.3 * sum(
            ~is_good & (strengths >= threshold)
        )

    actual = distribution.quantile(
        quality.estimate_drop_fraction(
            scored_df, distribution, labels_df, min_chance=0.3
        )
    )
    assert cost(actual) == pytest.approx(min(map(cost, strengths)))


def test_quality_scores_are_accurate_on_held_out_labels_without_leakage(
    spark, tmp_path
):
    scores = records(
        queries.quality_scores(spark, get_snapshot_path("sf0.01")), "doc_id"
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores
    )
    labels = {row["doc_id"]: row["quality"] for row in read_snapshot_table("labels")}
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    for name, columns in {
        "labels": ["doc_id", flipped_label_expr],
        "documents": ["doc_id", "text"],
    }.items():
        df = queries.read(spark, get_snapshot_path("sf0.01"), name).selectExpr(*columns)
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert records(queries.quality_scores(spark, str(tmp_path)), "doc_id") == scores


def test_pairs_are_bounded_and_cover_all_sampled_documents(spark):
    labels_df = spark.range(100).selectExpr(
        "nullif(id, 99) AS doc_id", "if(id = 50, NULL, id >= 7) AS good"
    )
    pairs = records(
        quality.pairs_from_labels(
            labels_df.union(labels_df), max_per_label=20, rivals=3
        )
    )
    winners, losers = ({pair[side] for pair in pairs} for side in ("winner", "loser"))
    assert len(pairs) == 60 and losers == set(range(7))
    assert len(winners) == 20 and winners <= set(range(7, 99)) - {50}


def test_quantile_does_not_split_ties():
    distribution = quality.Distribution(np.array([-1.0, 1.0, 5.0]), np.array([2, 6, 2]))
    assert [distribution.quantile(fraction) for fraction in (0, 0.2, 0.5, 0.8, 1)] == [
        -2,
        0,
        0,
        3,
        6,
    ]


def test_handles_edge_case_rows_and_pairs(spark):
    texts = [
        *(generate_text(40 + i, i) for i in range(10)),
        *(f"BUY{i}!! " * 40 for i in range(10)),
    ]
    edge_cases = [
        dict(doc_id=0, text=texts[0]),
        dict(doc_id=None, text="x"),
        dict(doc_id=30),
        dict(doc_id=31, text=""),
    ]
    docs = documents(
        spark,
        [
            *texts,
            *edge_cases,
            dict(doc_id=32, text=generate_text(50, 99) + " BUY!!" * 200_000),
        ],
    )
    pairs = [*((i, i + 10) for i in range(10)), (0, 10), (None, 3), (4, 777), (5, 5)]
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner LONG, loser LONG")
    )
    scored_rows = quality.score_documents(docs, ranker).collect()
    strengths = dict(scored_rows)
    assert (
        len(scored_rows) == 25
        and np.isfinite(list(strengths.values())).all()
        and strengths[30] == strengths[31]
    )
    assert min(strengths[i] for i in range(10)) > max(
        strengths[i] for i in (*range(10, 20), 32)
    )

    single_class_ranker = quality.fit_ranker(
        docs, quality.pairs_from_labels(docs.selectExpr("doc_id", "true AS good"))
    )
    assert set(
        values(quality.score_documents(docs, single_class_ranker), "strength")
    ) == {0}
