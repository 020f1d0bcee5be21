"""Find all runs (maximal repetitions) in a word stream using online square detection (based on Kosolobov, 2015).

A square is a word sequence followed by itself. If its period is in (2b, 4b] for a power of two b,
its first half contains a block of b words that ends at a multiple of b. Whenever such a block is completed, a
"catcher" checks the next 4b words for another occurrence of it. The smallest blocks, of two words, also cover all
shorter periods. Blocks with the same end position share a catcher, and at most two catchers per size are active.

A match gives the start of the repetition, and thus the position at which its square would be complete. At that
position the square is confirmed if its halves are equal. Each later word that equals the word one period earlier
completes another square, which is merged into the same run.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from hazecast.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Shorter runs are not guaranteed to repeat a two-word block.
MIN_RUN_LENGTH = 5

_DIRECT_COMPARE_LENGTH = 32
# Fingerprint parameters: a Mersenne prime modulus and an arbitrary base.
_MODULUS = (1 << 89) - 1
_BASE = 0x1B873593_9E3779B9_7F4A7C


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _FingerprintedText:
    """Buffer of the words read so far. Compares long spans in constant time using lazy Karp-Rabin fingerprints."""

    def __init__(self):
        self.words: list[int] = []
        self._prefixes, self._powers = [0], [1]

    def end_alike(self, left_end: int, right_end: int, length: int) -> bool:
        """Return whether the `length` words preceding the two positions are equal."""
        words = self.words
        prefixes = self._prefixes
        powers = self._powers
        n_direct = min(length, _DIRECT_COMPARE_LENGTH)
        if (
            length > left_end
            or words[left_end - n_direct : left_end]
            != words[right_end - n_direct : right_end]
        ):
            return False
        if length == n_direct:
            return True
        for word in words[len(prefixes) - 1 : right_end]:
            prefixes.append((prefixes[-1] * _BASE + word) % _MODULUS)
            powers.append(powers[-1] * _BASE % _MODULUS)
        prefix_diff = (
            prefixes[right_end - length] - prefixes[left_end - length]
        ) * powers[length]
        return (prefixes[right_end] - prefixes[left_end] - prefix_diff) % _MODULUS == 0

    def catch(self, end: int, period: int) -> int | None:
        """Return the repetition's start if the text ends with the block before `end` and no earlier block found it."""
        block_size = max(2, (1 << (period - 1).bit_length()) // 4)

        def differs(length: int) -> bool:
            return not self.end_alike(end, end + period, length)

        if differs(block_size) or not differs(2 * block_size):
            return None
        return (
            end
            + 1
            - bisect_left(range(2 * block_size), True, block_size + 1, key=differs)
        )


def detect_runs(stream: Iterable[int], min_words: int) -> Iterator[Run]:
    """Yield each run spanning at least `min_words` and two periods in a stream of word ids, as soon as it ends."""
    text = _FingerprintedText()
    words = text.words
    # End positions of tracked blocks keyed by last word, and candidate squares keyed by completion position.
    catchers: dict[int, list[int]] = {}
    candidates: dict[int, list[tuple[int, int]]] = {}
    # (period, start) of each run that extends to the current position, in ascending order of period.
    active_runs: list[tuple[int, int]] = []

    for n, word in enumerate(stream, start=1):
        words.append(word)
        if active_runs:
            for period, start in active_runs[:]:
                if words[-1 - period] != word:
                    active_runs.remove((period, start))
                    yield Run(start, n - 1 - start, period)

        if word in catchers:
            for end in catchers[word]:
                period = n - end
                # Inside a run, skip multiples of its period, which would only detect the same run again.
                if (
                    words[end - 2] != words[-2]
                    or active_runs
                    and end > active_runs[0][1]
                    and period % active_runs[0][0] == 0
                ):
                    continue
                if (start := text.catch(end, period)) is not None:
                    candidates.setdefault(
                        start + max(min_words, 2 * period), []
                    ).append((period, start))

        if n in candidates:
            for period, start in sorted(candidates.pop(n)):
                is_covered = any(
                    run_start <= start and period % run_period == 0
                    for run_period, run_start in active_runs
                )
                if not is_covered and text.end_alike(n - period, n, n - period - start):
                    insort(active_runs, (period, start))

        if not n & 1:
            catchers.setdefault(word, []).append(n)
            if (expired_end := n - 4 * (n & -n)) > 0:
                ends = catchers.pop(words[expired_end - 1])
                if len(ends) > 1:
                    ends.remove(expired_end)
                    catchers[words[expired_end - 1]] = ends

    yield from (Run(start, len(words) - start, period) for period, start in active_runs)
