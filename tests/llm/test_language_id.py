"""Test character models against a reference Kneser-Ney implementation, and language identification on held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from hazecast.llm import kneser_ney, language_id, queries
from hazecast.llm.language_id import drop_rejected, train_language_identifier
from hazecast.sources.workspace import intermediate_tables
from tests.llm.support import (
    documents,
    read_snapshot_table,
    generate_text,
    count_rows_by,
)
from tests.support import records, get_snapshot_path, values

SYLLABLES = {
    "aa": "ta ko ri me sul an",
    "bb": "zhe vy щи да ost krz",
    "unknown": "oq ith wex ulm fa ju",
}
TRAINING_TEXTS = ["the cat sat on the mat", "a rat ate the hat", "that cat"]


def fit_character_model(spark, max_entries: int) -> kneser_ney.CharacterModel:
    texts = spark.createDataFrame(
        [(0, text) for text in TRAINING_TEXTS], "corpus INT, text STRING"
    )
    with intermediate_tables("test") as materialize:
        return kneser_ney.estimate_models(
            kneser_ney.count_ngrams(texts, 3), 3, max_entries, materialize
        )[0]


def trigrams(text: str) -> list[str]:
    return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]


def reference_probability(
    ngram: str, texts: list[str] = TRAINING_TEXTS, n_symbols: int | None = None
) -> float:
    counts = {3: Counter(observed for text in texts for observed in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(longer_ngram[1:] for longer_ngram in counts[order + 1])
    probability = 1 / ((n_symbols or len(counts[1])) + 1)
    for order in (1, 2, 3):
        count_of_counts = Counter(counts[order].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if context_counts := [
            n
            for observed, n in counts[order].items()
            if observed[:-1] == ngram[-order:-1]
        ]:
            discounted_count = max(counts[order][ngram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(context_counts) * probability
            ) / sum(context_counts)
    return probability


def test_cross_entropy_matches_reference_regardless_of_chunk_size(spark, monkeypatch):
    model = fit_character_model(spark, 1000)
    normalised = {"The  CAT, 42 hats!": "the cat hats", "éx": "éx"}
    expected = [
        np.mean([-math.log2(reference_probability(ngram)) for ngram in trigrams(text)])
        for text in normalised.values()
    ]
    for chunk_size in (1000, 2):
        monkeypatch.setattr(kneser_ney, "SYMBOLS_AT_ONCE", chunk_size)
        entropies, n_symbols = kneser_ney.cross_entropies(
            [model], ["", *normalised, "12"], 3
        )
        assert entropies[1:3, 0] == pytest.approx(
            expected, rel=1e-6
        ) and n_symbols.tolist() == [0, 13, 3, 0]


def test_predicts_language_with_lowest_reference_cross_entropy(spark):
    corpora = {
        lang: [generate_text(8, i, SYLLABLES[lang]) for i in range(6)]
        for lang in ("aa", "bb")
    }
    train_df = documents(
        spark,
        [
            dict(text=text, lang=lang)
            for lang, corpus in corpora.items()
            for text in corpus
        ],
    )
    n_symbols = len(
        {symbol for corpus in corpora.values() for symbol in "".join(corpus)}
    )
    texts = [
        generate_text(2, i, f"{SYLLABLES['aa']} {SYLLABLES['bb']}") for i in range(20)
    ]
    for text, prediction in zip(
        texts, train_language_identifier(train_df, order=3).judge(texts).to_pylist()
    ):
        (min_entropy, lang), (second_entropy, _) = sorted(
            (
                np.mean(
                    [
                        -math.log2(reference_probability(ngram, corpus, n_symbols))
                        for ngram in trigrams(text)
                    ]
                ),
                lang,
            )
            for lang, corpus in corpora.items()
        )
        other_entropies = second_entropy, math.log2(n_symbols + 1)
        odds_against = sum(
            2 ** ((min_entropy - entropy) * math.sqrt(len(text) + 2))
            for entropy in other_entropies
        )
        assert prediction["lang"] == lang and prediction[
            "cross_entropy"
        ] == pytest.approx(min_entropy)
        assert prediction["score"] == pytest.approx(1 / (1 + odds_against), rel=1e-4)


def test_model_above_max_entries_keeps_all_ngrams_and_sums_to_one(spark):
    stored_model = fit_character_model(spark, 25)
    alphabet = {*"".join(TRAINING_TEXTS), "?"}
    (model,) = kneser_ney.build_models(
        stored_model.weights.toArrow(), [0], stored_model.alphabet_size
    )
    all_ngrams = {
        ngram[start:]
        for text in TRAINING_TEXTS
        for ngram in trigrams(text)
        for start in range(3)
    }
    assert len(model.shares.hashes) == len(all_ngrams) > 25
    for context in ("th", "at", "  ", "zz"):
        ngrams = np.array(
            [
                [ord(symbol) for symbol in context + next_symbol]
                for next_symbol in alphabet
            ],
            np.uint32,
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("bound", [0, 25, 900])
def test_small_max_entries_does_not_change_predictions(
    spark, large_tables, monkeypatch, bound
):
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 1000)
    train_rows = [
        dict(text=generate_text(40, i, SYLLABLES[lang]), lang=lang)
        for lang in ("aa", "bb")
        for i in range(80)
    ]
    in_memory, stored = (
        train_language_identifier(documents(spark, train_rows), max_entries=n)
        for n in (100_000, bound)
    )
    assert (
        stored.limits == in_memory.limits
        and stored.is_stored
        and not in_memory.is_stored
    )
    collected = [
        table
        for model in stored.models.values()
        for table in (model.frequent.shares, model.frequent.backoffs)
    ]
    assert min(bound, 1) <= sum(len(table.hashes) for table in collected) <= bound

    texts = [
        generate_text(3 * i, f"new {i}", syllables)
        for syllables in SYLLABLES.values()
        for i in range(10)
    ]
    docs = documents(
        spark, [None, "12 😀", "漢字", *texts, *[dict(doc_id=None, text=texts[9])] * 9]
    )
    expected, actual = (
        count_rows_by(identifier.with_verdicts(docs), "row.doc_id", "verdict.*")
        for identifier in (in_memory, stored)
    )
    assert actual == expected and actual.total() == 42
    accepted = drop_rejected(docs, stored)
    assert accepted.columns == docs.columns and count_rows_by(
        accepted, "doc_id"
    ) == count_rows_by(drop_rejected(docs, in_memory), "doc_id")
    assert count_rows_by(
        stored.with_verdicts(documents(spark, ["123"])), "verdict.lang"
    ) == {("und",): 1}


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_snapshot_table("documents")}
    predictions = records(queries.languages(spark, get_snapshot_path("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in predictions]) < 0.01


def test_rejects_unknown_languages_and_handles_edge_cases(spark):
    train_rows = [
        dict(text=generate_text(40, i, SYLLABLES[lang]), lang=lang)
        for lang in ("aa", "bb")
        for i in range(80)
    ]
    train_rows += [
        dict(text=None, lang="aa"),
        dict(text="123", lang="digits"),
        dict(text="oq ith wex", lang=None),
    ]
    identifier = train_language_identifier(documents(spark, train_rows))
    assert list(identifier.models) == ["aa", "bb"]

    mostly_bb = f"{generate_text(2000, 0, SYLLABLES['aa'])} {generate_text(300_000, 0, SYLLABLES['bb']).upper()}"
    aa_doc = dict(doc_id=None, text=generate_text(20, "new", SYLLABLES["aa"]))
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + ́ 😀",
            generate_text(40, 0, SYLLABLES["unknown"]),
            mostly_bb,
            aa_doc,
            aa_doc,
        ],
    )
    predictions = values(
        docs.select("doc_id", identifier.verdict(spark).alias("verdict")),
        "verdict",
        "doc_id",
    )
    assert [
        (prediction["lang"], prediction["score"]) for prediction in predictions[:3]
    ] == [("und", 0)] * 3
    assert predictions[3]["lang"] != "und" and [
        prediction["lang"] for prediction in predictions[4:]
    ] == ["bb", "aa", "aa"]

    accepted = drop_rejected(docs, identifier)
    assert accepted.columns == docs.columns and count_rows_by(accepted, "doc_id") == {
        (4,): 1,
        (None,): 2,
    }


def test_ties_break_alphabetically_and_unlabelled_training_rejects_only_text_without_letters(
    spark,
):
    identifier = train_language_identifier(
        documents(spark, [dict(text="same words", lang=lang) for lang in "ba"])
    )
    assert identifier.judge(["same"])[0]["lang"].as_py() == "a"
    docs = documents(spark, ["words", "123"])
    assert count_rows_by(
        drop_rejected(docs, train_language_identifier(docs)), "text"
    ) == {("words",): 1}
