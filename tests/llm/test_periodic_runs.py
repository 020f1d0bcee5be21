"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
from itertools import count, groupby, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import square_catching
from hazecast.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from hazecast.llm.square_catching import Run, detect_runs
from tests.llm.support import documents, generate_text, count_rows_by, words
from tests.support import records


def brute_force_runs(sequence: list, min_words: int = 12) -> list[Run]:
    period_by_span = {}
    for period in range(1, len(sequence) // 2 + 1):
        start = 0
        for is_match, group in groupby(
            a == b for a, b in zip(sequence, sequence[period:])
        ):
            n_positions = len(list(group))
            if is_match and n_positions + period >= max(min_words, 2 * period):
                period_by_span.setdefault((start, n_positions + period), period)
            start += n_positions
    return sorted(
        (Run(*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(sequence: list, runs: list[Run]) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped_indices]


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def generate_repetitive_sequence(length: int, seed: int) -> list[int]:
    """Generate nested and overlapping runs by repeatedly copying earlier words at a random period."""
    rng, sequence = random.Random(seed), [0]
    while len(sequence) < length:
        period = rng.randint(1, min(len(sequence), rng.choice([3, 20, 200])))
        for _ in range(
            rng.choice(
                [period - 1, period, period + 1, rng.randint(0, 3 * period + 12)]
            )
        ):
            sequence.append(sequence[-period])
        sequence += rng.choices(range(4), k=rng.randint(0, 2))
    return sequence


ADVERSARIAL_TEXTS = {
    "one word": lambda n: [0] * n,
    "fibonacci": fibonacci_word,
    "thue-morse": lambda n: [i.bit_count() % 2 for i in range(n)],
    "interrupted": lambda n: ([0] * (n // 3) + [1]) * 3,
    "mirrored": lambda n: [0, 1] * (n // 4) + [1, 0] * (n // 4),
}


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(sequence=st.lists(st.integers(0, 1), max_size=90), min_words=st.integers(5, 14))
def test_short_binary_sequences_match_brute_force(sequence, min_words):
    assert sorted(detect_runs(sequence, min_words)) == sorted(
        brute_force_runs(sequence, min_words)
    )


def test_nested_and_overlapping_runs():
    for sequence in [
        *(generate_repetitive_sequence(400, seed) for seed in range(80)),
        *(factory(700) for factory in ADVERSARIAL_TEXTS.values()),
    ]:
        assert sorted(detect_runs(sequence, 12)) == sorted(brute_force_runs(sequence))


def test_detects_exact_square_but_not_truncated_square_at_every_offset():
    for period in (6, 7, 8, 9, 16, 17, 63, 64, 65):
        for start in range(70):
            square = [*range(-start, 0), *range(period), *range(period)]
            assert list(detect_runs(square, 12)) == [(start, 2 * period, period)]
            assert not list(detect_runs(square[:-1], 12))


def test_emits_run_without_lookahead():
    stream = count()
    assert list(
        islice(detect_runs((i % 3 if i < 20 else i for i in stream), 12), 1)
    ) == [(0, 20, 3)]
    assert next(stream) == 21


@pytest.mark.parametrize("name", ADVERSARIAL_TEXTS)
def test_comparisons_per_word_are_bounded(name, monkeypatch):
    calls = count()
    compare = square_catching._FingerprintedText.end_alike
    monkeypatch.setattr(
        square_catching._FingerprintedText,
        "end_alike",
        lambda *args: next(calls) < 0 or compare(*args),
    )
    assert (
        list(detect_runs(ADVERSARIAL_TEXTS[name](30_000), 12))
        and next(calls) < 20 * 30_000
    )


def test_find_periodic_runs_matches_brute_force(spark):
    rng = random.Random(0)
    vocab = ["a", "A", "é\xa0b", "\x00雾\x1f"]
    sequences = (generate_repetitive_sequence(150, seed) for seed in range(40))
    texts = [
        "".join(vocab[word_id] + rng.choice(" \t\n\v\f\r") for word_id in sequence)
        for sequence in sequences
    ]
    for text, row in zip(
        texts,
        records(find_periodic_runs(documents(spark, texts)), "doc_id"),
        strict=True,
    ):
        runs = brute_force_runs(words(text))
        assert [Run(**run) for run in row["runs"]] == runs
        assert words(row["text"]) == remove_repeated_words(words(text), runs)
        assert (
            row["n_words"]
            == len(words(text))
            == len(words(row["text"])) + row["n_dropped"]
        )


def test_handles_edge_case_rows(spark):
    clean_text = f" {generate_text(300, 0)}\n"
    passage = generate_text(70_000, 1)
    repetitive = dict(doc_id=4, text="Title\n\n" + "ha " * 11 + "ha\n\tThe  end. ")
    docs = documents(
        spark,
        [
            None,
            "",
            " \n",
            clean_text,
            repetitive,
            repetitive,
            dict(doc_id=None, text=f"{passage} " * 3),
        ],
    )
    assert count_rows_by(
        find_periodic_runs(docs), "doc_id", "n_words", "n_dropped", "text"
    ) == {
        (0, 0, 0, ""): 1,
        (1, 0, 0, ""): 1,
        (2, 0, 0, " \n"): 1,
        (3, 300, 0, clean_text): 1,
        (4, 15, 11, "Title\n\nha\n\tThe  end. "): 2,
        (None, 210_000, 140_000, f"{passage} "): 1,
    }
    collapsed_df = collapse_periodic_runs(docs.where("doc_id IN (0, 3, 4)"))
    assert collapsed_df.columns == docs.columns
    assert count_rows_by(collapsed_df, "text") == {
        (None,): 1,
        (clean_text,): 1,
        ("Title\n\nha\n\tThe  end. ",): 2,
    }
    assert find_periodic_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="at least 5"):
        find_periodic_runs(docs, min_words=4)
