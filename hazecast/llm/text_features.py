"""Fixed-length, language-agnostic feature vectors computed from full texts, for linear quality models."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazecast.llm.batches import hash_sequences, sliding_windows, hash_words
from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    bytes(range(0xC0, 0x100)),
    b"#$%&*+<=>@\\^_`{|}~",
    *(char.encode() for char in string.punctuation),
)
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)

_REPEAT_LENGTHS = (2, 5)
_N_WORD_STATS = 6 + len(_REPEAT_LENGTHS)
_N_LINE_STATS = 3

# Feature layout: text statistics first, followed by the hashed bag-of-words buckets.
N_TEXT_STATS = len(_BYTE_CLASSES) + _N_WORD_STATS + _N_LINE_STATS
N_WORD_BUCKETS = 128
N_FEATURES = N_TEXT_STATS + N_WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return finite features per text: byte class frequencies, word and line statistics, and a hashed bag of words."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    words, offsets = hash_words(texts)
    ngrams = [
        hash_sequences(sliding_windows(words, length)) for length in _REPEAT_LENGTHS
    ]

    stats = []
    for content, (start, end) in zip(contents, pairwise(offsets.tolist())):
        dup_fractions = (
            _duplicate_fraction(hashes[start : max(start, end - n + 1)])
            for n, hashes in zip(_REPEAT_LENGTHS, ngrams)
        )
        stats.append(
            [
                *_word_stats(words[start:end], len(content)),
                *dup_fractions,
                *_line_stats(content),
            ]
        )

    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
    byte_fractions = (
        byte_counts @ _CLASS_OF_BYTE / np.maximum(byte_counts.sum(axis=1), 1)[:, None]
    )
    n_words = np.diff(offsets)
    buckets = (words % N_WORD_BUCKETS).astype(np.int64) + (
        N_WORD_BUCKETS * np.arange(len(texts))
    ).repeat(n_words)
    bucket_counts = np.bincount(buckets, minlength=len(texts) * N_WORD_BUCKETS).reshape(
        len(texts), -1
    )
    return np.hstack(
        [
            np.sqrt(byte_fractions),
            stats,
            np.sqrt(bucket_counts / np.maximum(n_words, 1)[:, None]),
        ]
    )


def _duplicate_fraction(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(sorted_hashes), 1
    )


def _word_stats(words: np.ndarray, n_bytes: int) -> list[float]:
    n = len(words)
    if not n:
        return [0.0, 1.0, 0.0, 0.0, 0.0, 0.0]
    _, counts = np.unique(words, return_counts=True)
    adjacent_dup_fraction = np.count_nonzero(words[1:] == words[:-1]) / n
    return [
        np.log1p(n),
        (n + 1) ** -0.5,
        np.log(n_bytes / n),
        len(counts) / n,
        (counts.max() - 1) / n,
        adjacent_dup_fraction,
    ]


def _line_stats(content: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    if not lines:
        return [0.0] * _N_LINE_STATS
    n_terminal_punct = sum(line[-1] in b".?\"'" for line in lines)
    return [
        1 - len(set(lines)) / len(lines),
        n_terminal_punct / len(lines),
        np.log(len(content) / len(lines)),
    ]
