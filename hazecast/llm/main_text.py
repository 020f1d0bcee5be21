"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Each page is parsed into a token stream of tags and words. A suffix array over a host's streams finds long substrings
shared by its pages (`host_repeats`). Blocks covered by these are treated as the host's template, and unique content
is kept. Repetition cannot detect boilerplate that varies per page, such as ads and comments, or any boilerplate on
single-page hosts, so blocks are also filtered by markup and link density.

Each page is parsed twice: once for repeat detection and once for text extraction. Persisting the streams alongside
their shuffle files would use 50% more disk.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    octet_length,
    regexp_extract,
    when,
    xxhash64,
)

from hazecast.llm.batches import slice_by_bytes
from hazecast.llm.columns import cast_id, clean_text
from hazecast.llm.host_repeats import (
    COMMON,
    MARKED,
    OTHER,
    PERVASIVE,
    PROSE,
    RARE,
    BoilerplateRule,
    covered_blocks,
)
from hazecast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING,
    MAIN,
    Block,
    split_blocks,
)
from hazecast.llm.joins import get_broadcast_limit, lookup_join
from hazecast.models.shipping import register_pickle_by_value
from hazecast.sources.workspace import WIDE_ROW_WRITE_OPTIONS, materialize

register_pickle_by_value(__name__)

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]{1,255})"
_BROADCAST_BYTES = 64 << 20
_BYTES_PER_KEY = 64
_MAX_SEEN_PAGES = 200_000
_WRAPPER_PROSE_FRACTION = 0.9
_PARAGRAPH_CHARS = 200
_PARSED_SCHEMA = """
    page_id BIGINT, url STRING, host BIGINT,
    content BINARY, is_first BOOLEAN, stream STRING, kinds BINARY, marks BINARY"""
_TEXTS_SCHEMA = (
    "page_id BIGINT, url STRING, text STRING, n_chars BIGINT, template_chars BIGINT"
)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    pages_per_shard: int = 512,
) -> DataFrame:
    """Map each row of `page_id`, `url` and `html` to `page_id`, `url`, `text`, `n_chars` and `template_chars`.

    `text` holds the content blocks in page order, one per line. `template_chars` is the total length of the blocks
    covered by host-level repeats. Pages are never truncated, and malformed markup is tolerated. Null or empty pages
    yield empty text. Pages with identical blocks and block kinds, including duplicate rows, count once in repeat
    detection, but each gets an output row. Pages whose URL is null or has no host are filtered by markup only.
    Null ids pass through, other columns are ignored, and empty input gives an empty result.
    """
    hostname = lower(regexp_extract(clean_text("url"), _HOST_PATTERN, 1))
    pages = pages.select(
        cast_id("page_id").alias("page_id"),
        col("url").cast("string").alias("url"),
        when(hostname != "", xxhash64(hostname)).alias("host"),
        clean_text("html").alias("html"),
    )
    parsed = pages.mapInArrow(_parse_pages, _PARSED_SCHEMA)
    sizes = pages.where("host IS NOT NULL").select(
        "host", octet_length("html").alias("n_bytes")
    )
    covered = covered_blocks(
        parsed.where("host IS NOT NULL AND stream != '' AND is_first"),
        sizes,
        rule,
        pages_per_shard,
    )

    n_covered, max_levels_bytes = covered.agg(
        count("*"), F.max(length("levels"))
    ).first()
    broadcast_limit = get_broadcast_limit(
        pages.sparkSession,
        _BROADCAST_BYTES // ((max_levels_bytes or 0) + _BYTES_PER_KEY),
    )
    blocks = parsed.select("page_id", "url", "content", "stream", "marks")
    if n_covered > broadcast_limit:
        # Materialize first because the skew-aware join scans its input more than once.
        blocks = materialize(blocks, "parsed-pages", options=WIDE_ROW_WRITE_OPTIONS)
    return lookup_join(
        blocks, covered, "content", "left", room=broadcast_limit
    ).mapInArrow(_extract_text_batches, _TEXTS_SCHEMA)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse pages into blocks, flagging first occurrences per task so repeat detection avoids shuffling duplicates."""
    seen = set()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["html"])
    ):
        if len(seen) > _MAX_SEEN_PAGES:
            seen.clear()
        parsed = []
        for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            blocks = split_blocks(html)
            (stream, metadata), kinds = _serialize_blocks(blocks), bytes(
                _classify_blocks(blocks)
            )
            content_hash = xxhash.xxh3_128_digest(f"{host} {stream}".encode() + kinds)
            parsed.append(
                (content_hash, content_hash not in seen, stream, kinds, metadata)
            )
            seen.add(content_hash)
        columns = dict(
            zip(
                ("content", "is_first", "stream", "kinds", "marks"),
                map(list, zip(*parsed)),
            )
        )
        yield pa.record_batch(
            {name: chunk[name] for name in ("page_id", "url", "host")} | columns
        )


def _serialize_blocks(blocks: list[Block]) -> tuple[str, bytes]:
    """Return the token stream (one line of tag and text per block) and the blocks' packed numeric fields."""
    stream = "\n".join([f"<{block.tag}> {block.text}" for block in blocks])
    return stream, np.array([block[2:] for block in blocks], "<i4").tobytes()


def _deserialize_blocks(stream: str, metadata: bytes) -> list[Block]:
    lines = (line.partition("> ") for line in stream.split("\n"))
    numeric_fields = (
        np.frombuffer(metadata, "<i4").reshape(-1, len(Block._fields) - 2).tolist()
    )
    return [
        Block(text, tag[1:], *fields)
        for (tag, _, text), fields in zip(lines, numeric_fields)
    ]


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["stream"])
    ):
        texts, template_chars = [], []
        for stream, metadata, levels in zip(
            *(chunk[name].to_pylist() for name in ("stream", "marks", "levels"))
        ):
            blocks = _deserialize_blocks(stream, metadata)
            levels = list(levels or [RARE] * len(blocks))
            texts.append(
                "\n".join(
                    block.text for block in _select_content_blocks(blocks, levels)
                )
            )
            template_chars.append(
                sum(
                    len(block.text)
                    for block, level in zip(blocks, levels)
                    if level > RARE
                )
            )
        columns = {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "template_chars": template_chars,
        }
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], **columns}
        )


def _classify_blocks(blocks: list[Block]) -> list[int]:
    candidates = _find_candidate_indices(blocks)
    kinds = [OTHER] * len(blocks)
    marked = [i for i in candidates if blocks[i].flags & (ARTICLE | MAIN)]
    for i in marked or (i for i in candidates if _is_prose(blocks[i])):
        kinds[i] = MARKED if marked else PROSE
    return kinds


def _is_page_chrome(block: Block) -> bool:
    is_title = block.flags & HEADING and block.flags & (ARTICLE | MAIN)
    return bool(block.flags & FURNITURE or block.flags & HEADER and not is_title)


def _find_wrapper_panel(blocks: list[Block]) -> int:
    """Return the panel containing a title or article, its own page chrome and nearly all the prose, or 0 if none."""
    if not any(block.panel for block in blocks):
        return 0
    prose_chars = Counter()
    with_title = set()
    with_chrome = set()
    for block in blocks:
        if _is_page_chrome(block):
            with_chrome.add(block.panel)
        else:
            prose_chars[block.panel] += len(block.text) - block.link_chars
            if block.tag == "h1" or block.flags & ARTICLE:
                with_title.add(block.panel)
    return min(
        (
            panel
            for panel in with_title & with_chrome
            if prose_chars[panel] >= _WRAPPER_PROSE_FRACTION * prose_chars.total()
        ),
        default=0,
    )


def _is_prose(block: Block) -> bool:
    return 2 * block.link_chars < len(block.text)


def _find_candidate_indices(blocks: list[Block]) -> list[int]:
    """Return the indices of blocks that the markup does not identify as boilerplate."""
    wrapper = _find_wrapper_panel(blocks)
    candidates = [
        i
        for i, block in enumerate(blocks)
        if block.panel in (0, wrapper) and not _is_page_chrome(block)
    ]
    # If every block looks like page chrome, the article is nested in an unclosed menu or a misnamed wrapper.
    return candidates or [i for i, block in enumerate(blocks) if block.flags & ARTICLE]


def _filter_suspect_blocks(
    candidates: list[tuple[Block, int]],
) -> list[tuple[Block, int]]:
    """Drop suspected boilerplate unless it has a paragraph, or as much other prose, not repeated across the host."""
    unique_chars = Counter({0: _PARAGRAPH_CHARS})
    for block, level in candidates:
        if (
            block.suspect
            and _is_prose(block)
            and level < (PERVASIVE if block.flags & (ARTICLE | MAIN) else COMMON)
        ):
            unique_chars[block.suspect] += (
                _PARAGRAPH_CHARS if block.tag == "p" else len(block.text)
            )
    return [
        pair for pair in candidates if unique_chars[pair[0].suspect] >= _PARAGRAPH_CHARS
    ] or candidates


def _select_content_blocks(blocks: list[Block], levels: list[int]) -> list[Block]:
    def count_chars(pairs: list[tuple[Block, int]]) -> int:
        return sum(len(block.text) for block, _ in pairs)

    candidates = _filter_suspect_blocks(
        [(blocks[i], levels[i]) for i in _find_candidate_indices(blocks)]
    )
    if marked := [pair for pair in candidates if pair[0].flags & (ARTICLE | MAIN)]:
        articles, main_only = (
            [pair for pair in marked if pair[0].flags & ARTICLE == flag]
            for flag in (ARTICLE, 0)
        )
        # Treat <article> as a teaser if it is shorter than the unique prose elsewhere in <main>.
        is_teaser = count_chars(articles) < count_chars(
            [pair for pair in main_only if _is_prose(pair[0]) and pair[1] == RARE]
        )
        marked = main_only if is_teaser else articles or main_only
        unique = [pair for pair in marked if pair[1] < PERVASIVE]
        # A mostly repeated article is duplicate content rather than a template, so keep all of it.
        selected = unique if 2 * count_chars(unique) >= count_chars(marked) else marked
    else:
        prose = [
            pair for pair in candidates if _is_prose(pair[0]) and pair[1] < PERVASIVE
        ]
        selected = [pair for pair in prose if pair[1] == RARE] or prose
    return [block for block, _ in selected]
