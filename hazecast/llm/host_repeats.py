"""Use suffix arrays to find page blocks covered by substrings that repeat across a host.

A host's distinct pages are hash-partitioned into shards of bounded size. Each shard concatenates its token streams and
sorts the suffixes once. Suffixes that start with the same substring form an interval, and intervals are merged across
shards by summing their page counts. The result is joined back to the shards, whose suffixes locate the covered tokens.

A shard keeps every interval that occurs outside a marked article, and keeps the others only if they are locally
frequent. If the pruned intervals could change a decision, the host is reprocessed without that pruning. The result
therefore matches a single suffix array over the whole host, regardless of sharding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.batches import (
    group_starts,
    hash_sequences,
    sliding_windows,
    hash_words,
)
from hazecast.llm.joins import MAX_TEXT_JOIN_KEYS, lookup_join
from hazecast.llm.suffix_array import count_streams, substring_intervals
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import (
    WIDE_ROW_WRITE_OPTIONS,
    Writer,
    intermediate_tables,
    materialize,
)

register_pickle_by_value(__name__)

# Repetition levels: how often a substring occurs across a host's pages.
RARE, COMMON, PERVASIVE = range(3)
# Block kinds: inside a marked article, candidate article text on a page without article markup, or neither.
MARKED, PROSE, OTHER = range(3)

_SHARD_BYTES = 4 << 20
_SHARDS_SCHEMA = """
    host BIGINT, shard BIGINT, unreported BIGINT, n_pages ARRAY<INT>, n_outside ARRAY<INT>,
    contents ARRAY<BINARY>, n_prose ARRAY<BIGINT>, page_bounds ARRAY<BIGINT>, block_bounds ARRAY<BIGINT>,
    positions ARRAY<INT>, kinds ARRAY<TINYINT>, intervals ARRAY<INT>, keys ARRAY<BIGINT>"""


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a substring of `min_tokens` words and tags as boilerplate, on hosts of any size.

    Outside marked articles, the substring must occur on `min_pages` distinct pages. An unmarked page is not counted if
    such repeats exceed the `copied` fraction of its prose, since that indicates a duplicated article.
    Articles quote and copy each other, so inside a marked article the substring must meet the `pervasive` threshold:
    a minimum count and fraction of the host's pages. A block is removed if boilerplate covers at least the `coverage`
    fraction of its tokens.
    """

    min_tokens: int = 6
    min_pages: int = 3
    copied: float = 0.8
    pervasive: tuple[int, float] = (6, 0.8)
    coverage: float = 0.7

    @property
    def fewest_pages(self) -> int:
        return min(self.min_pages, self.pervasive[0])


class _Shard(NamedTuple):
    """A subset of a host's pages, with the sorted suffixes of their concatenation that are boilerplate candidates.

    Per page: `contents` is its key, `n_prose` its number of substrings within prose, and `page_bounds` its block range.
    Per block: `block_bounds` is its token range.
    Per suffix: `positions` is its token offset, `kinds` the kind of the blocks containing its substring, and
    `intervals` its interval index.
    Per interval: `keys` is the hash of the host and substring.
    """

    contents: np.ndarray
    n_prose: np.ndarray
    page_bounds: np.ndarray
    block_bounds: np.ndarray
    positions: np.ndarray
    kinds: np.ndarray
    intervals: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, host: int, pages: dict[bytes, tuple[str, bytes]], length: int
    ) -> "_Shard":
        streams, block_kinds = zip(*pages.values())
        blocks = pc.split_pattern(pa.array(streams, pa.large_string()), "\n")
        tokens, block_bounds = hash_words(blocks.flatten())
        page_bounds = blocks.offsets.to_numpy().astype(np.int64)
        positions, intervals, page_indices = substring_intervals(
            tokens, block_bounds[page_bounds], length
        )

        kinds = np.frombuffer(b"".join(block_kinds), np.int8).repeat(
            np.diff(block_bounds)
        )
        run_ids = np.cumsum(np.diff(kinds, prepend=0) != 0)
        kinds = np.where(
            run_ids[positions] == run_ids[positions + length - 1],
            kinds[positions],
            OTHER,
        )
        n_prose = np.bincount(page_indices[kinds == PROSE], minlength=len(pages))
        keys = (
            hash_sequences(sliding_windows(tokens, length)).view(np.int64)[
                positions[group_starts(intervals)]
            ]
            ^ host
        )
        suffixes = positions.astype(np.int32), kinds, intervals.astype(np.int32)
        return cls(
            np.array(list(pages), object),
            n_prose,
            page_bounds,
            block_bounds,
            *suffixes,
            keys
        )

    @property
    def page_at(self) -> np.ndarray:
        return np.arange(len(self.contents)).repeat(
            np.diff(self.block_bounds[self.page_bounds])
        )[self.positions]

    def count_pages(self, suffix_mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count distinct pages per interval, using only the suffixes selected by `suffix_mask`."""
        return count_streams(
            self.intervals[suffix_mask], self.page_at[suffix_mask], len(self.keys)
        ).astype(np.int32)

    def only(self, interval_mask: np.ndarray) -> "_Shard":
        """Return the shard filtered to the intervals selected by `interval_mask`."""
        mask = interval_mask[self.intervals]
        intervals = (np.cumsum(interval_mask, dtype=np.int32) - 1)[self.intervals[mask]]
        return self._replace(
            positions=self.positions[mask],
            kinds=self.kinds[mask],
            intervals=intervals,
            keys=self.keys[interval_mask],
        )

    def copies(self, levels: np.ndarray, threshold: float) -> np.ndarray:
        """Flag pages where common substrings exceed the `threshold` fraction of the prose, excluding pervasive ones."""

        def count_prose_substrings(level: int) -> np.ndarray:
            mask = (self.kinds == PROSE) & (levels[self.intervals] == level)
            return np.bincount(self.page_at[mask], minlength=len(self.contents))

        return count_prose_substrings(COMMON) > threshold * (
            self.n_prose - count_prose_substrings(PERVASIVE)
        )

    def block_levels(self, levels: np.ndarray, rule: BoilerplateRule) -> np.ndarray:
        """Return the highest level at which each block meets the coverage threshold, given per-interval `levels`."""
        levels = levels[self.intervals]
        levels[(levels == COMMON) & (self.kinds == MARKED)] = RARE
        min_covered = rule.coverage * np.diff(self.block_bounds)
        result = np.zeros(len(self.block_bounds) - 1, np.int8)
        for level in (COMMON, PERVASIVE):
            covered = np.zeros(self.block_bounds[-1], np.int32)
            covered[
                self.positions[levels >= level][:, None] + np.arange(rule.min_tokens)
            ] = 1
            result += np.add.reduceat(covered, self.block_bounds[:-1]) >= min_covered
        return result

    def as_row(
        self, metadata: dict, suffix_mask: np.ndarray | bool = True
    ) -> pa.RecordBatch:
        """Serialize the shard as one row.

        Each interval's `n_outside` counts the pages with a suffix in `suffix_mask` outside a marked article.
        """
        counts = {
            "n_pages": self.count_pages(),
            "n_outside": self.count_pages(suffix_mask & (self.kinds != MARKED)),
        }
        return pa.record_batch(
            {
                name: [value]
                for name, value in (metadata | counts | self._asdict()).items()
            }
        )


def covered_blocks(
    pages_df: DataFrame,
    sizes_df: DataFrame,
    rule: BoilerplateRule,
    pages_per_shard: int,
) -> DataFrame:
    """Return a materialized table of block `levels` (one byte per block) for each `content` with a covered block.

    `pages_df` has a numeric `host`, a `content` key derived from the host and page content, a token `stream` with one
    line per block, and the block `kinds` (one byte per block). Rows with the same content are counted once. Shards are
    planned from `sizes_df`, which has the `host` and approximate `n_bytes` of each page.
    """

    def recount_without_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for metadata, shard, levels in _iter_shard_levels(batches):
            is_duplicate = shard.copies(levels, rule.copied)
            filtered_shard = shard.only(levels > RARE)
            yield filtered_shard.as_row(metadata, ~is_duplicate[filtered_shard.page_at])

    def compute_block_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard, levels in _iter_shard_levels(batches):
            block_levels = shard.block_levels(levels, rule)
            levels_by_page = [
                block_levels[start:end].tobytes()
                for start, end in pairwise(shard.page_bounds)
            ]
            has_covered_block = np.logical_or.reduceat(
                block_levels > RARE, shard.page_bounds[:-1]
            )
            yield pa.record_batch(
                {"content": shard.contents, "levels": levels_by_page}
            ).filter(has_covered_block)

    with intermediate_tables("host-repeats", WIDE_ROW_WRITE_OPTIONS) as write_table:
        n_shards = ceil(
            greatest(count("*") / pages_per_shard, F.sum("n_bytes") / _SHARD_BYTES)
        )
        hosts_df = sizes_df.groupBy("host").agg(
            n_shards.alias("n_shards"), count("*").alias("n_rows")
        )
        hosts_df = write_table(hosts_df.where(col("n_rows") >= rule.fewest_pages))
        shards_df = write_table(
            _build_sorted_shards(pages_df, hosts_df, rule, rule.pervasive[1] / 2)
        )
        repeats_df = _merge_interval_counts(shards_df, rule, write_table)

        rescan_df = repeats_df.where("is_doubtful").select("host").distinct()
        if not rescan_df.isEmpty():
            unpruned_df = write_table(
                _build_sorted_shards(
                    pages_df, write_table(hosts_df.join(rescan_df, "host")), rule, 0
                )
            )
            shards_df = shards_df.join(rescan_df, "host", "left_anti").unionByName(
                unpruned_df
            )
            repeats_df = _merge_interval_counts(shards_df, rule, write_table)

        shards_df = write_table(
            _with_levels(shards_df, repeats_df, rule).mapInArrow(
                recount_without_duplicates, _SHARDS_SCHEMA
            )
        )
        recounts_df = (
            _explode_intervals(shards_df)
            .groupBy("key")
            .agg(F.sum("n_outside").alias("n_outside"))
        )
        repeats_df = write_table(repeats_df.drop("n_outside").join(recounts_df, "key"))
        covered_df = _with_levels(shards_df, repeats_df, rule).mapInArrow(
            compute_block_levels, "content BINARY, levels BINARY"
        )
        return materialize(covered_df, "covered-blocks")


def _build_sorted_shards(
    pages_df: DataFrame, hosts_df: DataFrame, rule: BoilerplateRule, min_support: float
) -> DataFrame:
    """Partition pages into shards and sort their suffixes, returning one row per shard.

    An interval pruned by `min_support` occurs on at most `unreported` pages, below that fraction of the shard's pages.
    """

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct_pages = {}
        for batch in batches:
            host, shard_id, n_shards = (
                batch[name][0].as_py() for name in ("host", "shard", "n_shards")
            )
            contents, *block_columns = (
                batch[name].to_pylist() for name in ("content", "stream", "kinds")
            )
            distinct_pages.update(zip(contents, zip(*block_columns)))
        shard = _Shard.of(host, distinct_pages, rule.min_tokens)
        if n_shards == 1:
            # Most hosts have few pages. With a single shard the counts are final, so rare intervals are safe to prune.
            max_unreported = 0
            interval_mask = shard.count_pages() >= rule.fewest_pages
        else:
            max_unreported = max(1, math.ceil(min_support * len(distinct_pages))) - 1
            interval_mask = (shard.count_pages() > max_unreported) | (
                shard.count_pages(shard.kinds != MARKED) > 0
            )
        yield shard.only(interval_mask).as_row(
            {"host": host, "shard": shard_id, "unreported": max_unreported}
        )

    sharded_df = lookup_join(pages_df, hosts_df, "host", load="n_rows").select(
        "host", "n_shards", "content", "stream", "kinds"
    )
    sharded_df = sharded_df.withColumn("shard", pmod(xxhash64("content"), "n_shards"))
    return sharded_df.groupBy("host", "shard").applyInArrow(
        sort_suffixes, _SHARDS_SCHEMA
    )


def _explode_intervals(shards_df: DataFrame) -> DataFrame:
    counts = inline(arrays_zip(col("keys").alias("key"), "n_pages", "n_outside"))
    return shards_df.select("host", "unreported", counts)


def _merge_interval_counts(
    shards_df: DataFrame, rule: BoilerplateRule, write_table: Writer
) -> DataFrame:
    """Aggregate counts across shards to get `n_outside` and `is_pervasive` for each candidate boilerplate `key`.

    `is_doubtful` flags keys that could be pervasive but may have been pruned from some shards.
    """
    min_count, min_fraction = rule.pervasive
    totals_df = shards_df.groupBy("host").agg(
        F.sum(size("n_prose")).alias("n_all"), F.sum("unreported").alias("slack")
    )
    sums = (F.sum(name).alias(name) for name in ("n_pages", "n_outside", "unreported"))
    merged_df = (
        _explode_intervals(shards_df)
        .groupBy("key")
        .agg(F.min("host").alias("host"), count("*").alias("n_shards"), *sums)
    )
    # A substring that is pervasive on a host must also be frequent in aggregate across the shards that report it.
    merged_df = merged_df.where(
        (col("n_outside") >= rule.min_pages) | (col("n_pages") > col("unreported"))
    )

    threshold = greatest(lit(min_count), min_fraction * col("n_all"))
    max_undercount = col("slack") - col("unreported")
    flag_columns = {
        "is_pervasive": col("n_pages") >= threshold,
        "is_doubtful": (max_undercount > 0)
        & (col("n_pages") + max_undercount >= threshold),
    }
    merged_df = lookup_join(
        write_table(merged_df), write_table(totals_df), "host"
    ).withColumns(flag_columns)
    return write_table(
        merged_df.select("host", "key", "n_shards", "n_outside", *flag_columns)
    )


def _with_levels(
    shards_df: DataFrame, repeats_df: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return the shards that contain boilerplate, adding the `repeated` interval indices and their `levels`."""
    level = when(col("is_pervasive"), PERVASIVE).when(
        col("n_outside") >= rule.min_pages, COMMON
    )
    boilerplate_df = repeats_df.select("key", "n_shards", level.alias("level")).where(
        "level IS NOT NULL"
    )
    keys_df = shards_df.select(
        "host", "shard", posexplode("keys").alias("number", "key")
    )
    matches = lookup_join(
        keys_df, boilerplate_df, "key", load="n_shards", room=MAX_TEXT_JOIN_KEYS
    ).groupBy("host", "shard")
    matches = matches.agg(collect_list(struct("number", "level")).alias("found"))
    matches = matches.selectExpr(
        "host", "shard", "found.number AS repeated", "found.level AS levels"
    )
    # Force a sort-merge join: both sides are far larger in memory than on disk, so a size-based broadcast is unsafe.
    return shards_df.join(matches.hint("merge"), ["host", "shard"])


def _iter_shard_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, _Shard, np.ndarray]]:
    """Yield the metadata columns, the shard and its per-interval levels for each row from `_with_levels`."""
    for batch in batches:
        for i in range(len(batch)):
            names = (*_Shard._fields, "repeated", "levels")
            *fields, indices, matched_levels = (
                batch[name][i].values.to_numpy(zero_copy_only=False) for name in names
            )
            shard = _Shard(*fields)
            levels = np.full(len(shard.keys), RARE, np.int8)
            levels[indices] = matched_levels
            yield {
                name: batch[name][i].as_py() for name in ("host", "shard", "unreported")
            }, shard, levels
