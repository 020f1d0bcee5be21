"""Shingle sets, MinHash signatures and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of a document's bitmap. Samples that two documents share cancel in the XOR of their
bitmaps, so its popcount reflects only the samples that differ. The estimate is more precise for more similar
documents, and a sketch takes a sixteenth of the space of the signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.batches import (
    group_starts,
    mix64,
    hash_sequences,
    sliding_windows,
    hash_words,
)
from hazecast.models.shipping import register_pickle_by_value
from hazecast.settings import SEED

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate similarity settings, with the LSH banding and sketch distance cutoff derived from them.

    `miss` bounds two separate false-negative probabilities for a pair exactly at the threshold: that it shares no
    band, and that its sketch distance exceeds the cutoff. Both fall steeply for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    sketch_bits: int = 512
    miss: float = 1e-6
    seed: int = SEED

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.samples > self.miss
        ):
            raise ValueError(
                "The threshold must be at most 1, and high enough for this number of samples."
            )
        if self.sketch_bits % 64:
            raise ValueError("A sketch is a whole number of 64-bit words.")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (number of bands, samples per band) that still satisfies `miss`."""
        candidates = (
            (n_bands, width)
            for width in range(self.samples, 0, -1)
            for n_bands in range(1, self.samples // width + 1)
        )
        return next(
            (n_bands, width)
            for n_bands, width in candidates
            if (1 - self.threshold**width) ** n_bands <= self.miss
        )

    @cached_property
    def max_distance(self) -> int:
        """The sketch Hamming distance that a pair at the threshold exceeds with probability below `miss`."""
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_random_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        probs = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probs = self.threshold * probs + (1 - self.threshold) * flip_random_bit(
                flip_random_bit(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.miss))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check Jaccard similarity against the threshold, in integer arithmetic so that a pair exactly at it passes."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        unsaturated = np.maximum(
            1 - 2 * distance / self.sketch_bits, 1 / self.sketch_bits
        )
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.samples) * np.log(unsaturated)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words becomes a single shingle, or none if it has no words.
        """
        word_hashes, offsets = hash_words(pc.ascii_lower(texts))
        shingles = hash_sequences(sliding_windows(word_hashes, self.shingle_words))
        shingle_sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_shingles[group_starts(sorted_shingles)])
            else:
                shingle_sets.append(
                    hash_sequences(word_hashes[None, start:end])
                    if end > start
                    else word_hashes[:0]
                )
        return shingle_sets

    def min_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, each sample hashed with its index. Empty sets get arbitrary values."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        # Multiplying by an odd number permutes the odd 32-bit values.
        values = mix64(np.concatenate(shingle_sets)).astype(np.uint32) | 1
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.samples, dtype=np.uint32
            )
            | 1
        )
        minima = np.zeros((self.samples, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for factor, row in zip(factors, minima):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint64)
        signatures[sizes > 0] = minima.T
        return mix64(signatures | np.arange(self.samples, dtype=np.uint64) << 32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        n_bands, width = self.banding
        return hash_sequences(
            signatures[:, : n_bands * width].reshape(-1, n_bands, width)
        ).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        bit_indices = (signatures % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(signatures))[:, None]
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(signatures) * self.sketch_bits
            )
            & 1
        )
        return (
            np.packbits(parity.astype(bool)).view(np.int64).reshape(len(signatures), -1)
        )


def sketch_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the rows of `sketches`."""
    words = sketches.view(np.uint64)
    return np.bitwise_count(words[:, None] ^ words).sum(axis=2, dtype=np.int32)
