"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a unit direction, and a vector passes it if their inner product exceeds a fixed threshold, the cap height.
Similar vectors often pass the same filter, and unrelated ones rarely do. The number of filters grows with the number
of vectors, so filters are never enumerated: a direction concatenates one codeword from each of a few small subcodes.
Its inner product is then a sum with one term per subcode, and all sums above the threshold can be found without an
exhaustive search.

Each code applies its own Gaussian random projection. Codes therefore miss a pair independently, with a probability
that depends only on the pair's cosine similarity, not on the data or its dimensionality.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_CODEWORD_LENGTH = 32
_MAX_CODEWORDS = 512
_FILTERS_PER_CODE = 2
_MAX_CAP_FRACTION = 0.01
_TRIAL_PAIRS = 8192


@dataclass(frozen=True)
class ProductCodes:
    """`n_codes` independent codes, each with `n_words ** n_subcodes` filters of the same `height`."""

    n_codes: int
    n_subcodes: int
    n_words: int
    height: float
    seed: int

    @classmethod
    def design(
        cls, cap_fraction: float, cosine: float, miss: float, seed: int
    ) -> "ProductCodes":
        """Build codes whose caps each cover at most `cap_fraction` of the sphere.

        Uses enough codes that a pair with similarity `cosine` is missed with probability at most `miss`.
        """
        cap_fraction = min(cap_fraction, _MAX_CAP_FRACTION)
        n_filters = _FILTERS_PER_CODE / cap_fraction
        n_subcodes = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        height = cap_height(cap_fraction, n_subcodes * _CODEWORD_LENGTH)
        single_code = cls(
            1, n_subcodes, math.ceil(n_filters ** (1 / n_subcodes)), height, seed
        )
        return replace(
            single_code,
            n_codes=math.ceil(
                math.log(miss) / math.log1p(-single_code._chance_to_meet(cosine))
            ),
        )

    def subcodes(self, code_index: int) -> np.ndarray:
        """Return each subcode's codewords, scaled so that concatenating one from each gives a unit vector."""
        codewords = np.random.default_rng([self.seed, code_index]).standard_normal(
            (self.n_subcodes, self.n_words, _CODEWORD_LENGTH)
        )
        return (_normalize(codewords) / math.sqrt(self.n_subcodes)).astype(np.float32)

    def project(self, vectors: np.ndarray, code_index: int) -> np.ndarray:
        """Project non-zero vectors onto the unit sphere of the given code's filters."""
        shape = vectors.shape[1], self.n_subcodes * _CODEWORD_LENGTH
        projection = np.random.default_rng(
            [self.seed, code_index, shape[0]]
        ).standard_normal(shape, np.float32)
        return _normalize(vectors.astype(np.float32) @ projection)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the ids of the filters each vector passes, and each vector's offsets into it."""
        rows, filter_ids = [], []
        for code_index in range(self.n_codes):
            matched_rows, direction_ids = list_decode(
                self.project(vectors, code_index),
                self.subcodes(code_index),
                self.height,
            )
            rows.append(matched_rows)
            filter_ids.append(direction_ids * self.n_codes + code_index)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        order = np.argsort(rows, kind="stable")
        return filter_ids[order], np.searchsorted(
            rows[order], np.arange(len(vectors) + 1)
        )

    def _chance_to_meet(self, cosine: float) -> float:
        """Estimate one code's collision probability at `cosine` as the simulated rate minus three standard errors."""
        rng = np.random.default_rng(self.seed + 1)
        left, noise = rng.standard_normal(
            (2, _TRIAL_PAIRS, self.n_subcodes * _CODEWORD_LENGTH), np.float32
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        left_hits, right_hits = (
            set(zip(*list_decode(_normalize(side), self.subcodes(0), self.height)))
            for side in (left, right)
        )
        collision_rate = (
            len({pair for pair, _ in left_hits & right_hits}) / _TRIAL_PAIRS
        )
        lower_bound = collision_rate - 3 * math.sqrt(
            collision_rate * (1 - collision_rate) / _TRIAL_PAIRS
        )
        if lower_bound <= 0:
            raise ValueError(
                f"A cosine of {cosine} is too low for filters to tell near copies from other vectors."
            )
        return lower_bound


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cap_height(cap_fraction: float, dimension: int) -> float:
    """Return the inner product threshold of a cap that covers `cap_fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, cap_fraction * area[-1])])


def list_decode(
    points: np.ndarray, subcodes: np.ndarray, height: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and direction ids of all point-direction pairs with an inner product of at least `height`.

    A point's slack is its best direction's score minus `height`, and each suboptimal codeword reduces it. Codewords
    are chosen one subcode at a time while the slack is non-negative, so every retained prefix yields a result.
    """
    n_subcodes, n_words, _ = subcodes.shape
    scores = points.reshape(len(points), n_subcodes, -1).transpose(
        1, 0, 2
    ) @ subcodes.transpose(0, 2, 1)
    max_scores = scores.max(axis=2)
    total_slack = max_scores.sum(axis=0) - height
    rows = np.flatnonzero(total_slack >= 0)
    direction_ids, slack = np.zeros(len(rows), np.int64), total_slack[rows]
    for subcode_scores, subcode_max in zip(scores, max_scores):
        candidate_rows, codewords = np.divmod(
            np.flatnonzero(subcode_scores >= (subcode_max - total_slack)[:, None]),
            n_words,
        )
        starts, ends = (
            np.searchsorted(candidate_rows, rows, side) for side in ("left", "right")
        )
        prefix_indices = np.arange(len(rows)).repeat(ends - starts)
        codewords = codewords[
            np.arange(len(prefix_indices))
            + (ends - np.cumsum(ends - starts))[prefix_indices]
        ]
        rows = rows[prefix_indices]
        slack = slack[prefix_indices] - (
            subcode_max[rows] - subcode_scores[rows, codewords]
        )
        rows, direction_ids, slack = (
            values[slack >= 0]
            for values in (
                rows,
                direction_ids[prefix_indices] * n_words + codewords,
                slack,
            )
        )
    return rows, direction_ids
