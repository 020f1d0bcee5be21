"""Convert chat logs to training text: deduplicate cumulative snapshots, then apply a chat template.

A service that logs the whole conversation on every request stores each dialogue many times, as increasingly long
snapshots. Every turn gets a rolling hash of all turns up to it. A conversation whose final hash matches a non-final
hash of another is a prefix of that conversation, and an anti-join removes it. This step shuffles only hashes.

Everything here is a Spark SQL expression. The rolling hash is a running sum, so hashing a very long conversation
can be spread across many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from hazecast.llm.columns import cast_id, clean_text
from hazecast.llm.joins import MAX_TEXT_JOIN_KEYS, lookup_join
from hazecast.operators.series import Series, SeriesSet
from hazecast.sources.workspace import materialize, materialized

MAX_ROW_CHARS = 1 << 24

# Neither column is ever null, which makes joins null-safe for the conversation without an id.
_CONVERSATION_KEY = ["has_id", "number"]
_TURN_ORDER = ["is_unnumbered", "turn", "digest"]
# Four sums of 32-bit terms make a 128-bit hash that cannot overflow.
_HASH_SUM_COLUMNS = [f"sum_{i}" for i in range(4)]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, newline, text, `end`, newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so that a message cannot inject a fake turn."""
        split_patterns = (
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in (self.start, self.end)
        )
        has_marker = text.contains(self.start) | text.contains(self.end)
        return when(
            has_marker, regexp_replace(text, "|".join(split_patterns), " ")
        ).otherwise(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_row_chars: int = MAX_ROW_CHARS,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as one row per conversation that is not a prefix of another.

    Returns `conv_id`, `part`, `n_turns`, `n_copies` (the number of logs with exactly this conversation), `text`, and
    `loss_spans`, the half-open code point ranges written by the trained role, including the end marker. `part` is 0
    unless the conversation is too long for one row: a turn's `part` is its character offset, integer-divided by
    `max_row_chars`.

    Turn numbers only determine order: gaps are ignored, nulls sort last, and any number of ties are broken by a digest
    of role and text. Duplicate rows count once. Among identical conversations the smallest id is kept. A null role
    becomes `unknown`, a null text becomes empty, and rows with a null `conv_id` form one conversation. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    turns = _render_turns(turns, template)
    turn_key = struct(*_CONVERSATION_KEY, *_TURN_ORDER).alias("key")
    with materialized(
        SeriesSet.of(turns.drop("text"), _CONVERSATION_KEY, _TURN_ORDER).apply(
            _add_prefix_hashes
        ),
        "turn-hashes",
    ) as hashed_turns:
        hashed_turns = hashed_turns.withColumn(
            "part", expr(f"(end - n_chars) DIV {max_row_chars}")
        )
        maximal_parts = materialize(
            _summarize_parts(hashed_turns).join(
                _find_maximal_conversations(hashed_turns), _CONVERSATION_KEY
            ),
            "maximal-conversations",
        )
        overflow_turns = materialize(
            hashed_turns.where("part > 0").select(turn_key, "part"), "overflowing-turns"
        )

    turns_with_part = lookup_join(
        turns.select("*", turn_key),
        overflow_turns,
        "key",
        "left",
        room=MAX_TEXT_JOIN_KEYS,
    ).fillna({"part": 0})
    text = array_join(sort_array(collect_set(struct(*_TURN_ORDER, "text")))["text"], "")
    parts = (
        turns_with_part.groupBy(*_CONVERSATION_KEY, "part")
        .agg(text.alias("text"))
        .join(maximal_parts, [*_CONVERSATION_KEY, "part"])
    )
    return parts.selectExpr(
        "if(has_id, number, NULL) AS conv_id",
        "part",
        "n_turns",
        "n_copies",
        "text",
        "loss_spans",
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn's `text` with the template and add its length as `n_chars`.

    `n_trained` is the length of the loss span, which ends before the trailing newline. It is null for untrained roles.
    """
    role = coalesce(col("role").cast("string"), lit("unknown"))
    text = clean_text("text")
    rendered = turns.select(
        cast_id("conv_id").isNotNull().alias("has_id"),
        zeroifnull(cast_id("conv_id")).alias("number"),
        cast_id("turn").isNull().alias("is_unnumbered"),
        cast_id("turn").alias("turn"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("digest"),
        concat(lit(template.start), template.defused(role), lit("\n")).alias("head"),
        concat(template.defused(text), lit(template.end)).alias("body"),
        (role == template.trained_role).alias("is_trained"),
    )
    length_exprs = (
        "length(head) + length(body) + 1 AS n_chars",
        "if(is_trained, length(body), NULL) AS n_trained",
    )
    return rendered.selectExpr(
        *_CONVERSATION_KEY,
        *_TURN_ORDER,
        r"concat(head, body, '\n') AS text",
        *length_exprs,
    )


def _add_prefix_hashes(conversations: Series) -> DataFrame:
    """Deduplicate turns and add each turn's rolling `prefix` hash and `end` offset within the conversation.

    Each turn is hashed with its position, so the sums depend on turn order.
    """
    turns = conversations.holding(conversations.rows.distinct()).numbered("position")
    hash_terms = {
        name: shiftright(xxhash64(lit(name), "position", "digest"), 32)
        for name in _HASH_SUM_COLUMNS
    }
    running_sums = turns.with_columns(
        {**hash_terms, "end": col("n_chars")}
    ).with_running_sums([*_HASH_SUM_COLUMNS, "end"])
    hashed_turns = running_sums.with_totals({"n_turns": count("*")}).rows.withColumn(
        "is_last", expr("position = n_turns")
    )
    prefix = struct("position", *_HASH_SUM_COLUMNS).alias("prefix")
    return hashed_turns.select(
        *_CONVERSATION_KEY,
        *_TURN_ORDER,
        "n_chars",
        "n_trained",
        "end",
        "is_last",
        prefix,
    )


def _find_maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    by_final_hash = hashed_turns.where("is_last").groupBy("prefix")
    deduplicated = by_final_hash.agg(
        F.min(struct(*_CONVERSATION_KEY)).alias("first"), count("*").alias("n_copies")
    )
    proper_prefixes = hashed_turns.where("NOT is_last").select("prefix").distinct()
    return deduplicated.join(proper_prefixes, "prefix", "left_anti").select(
        "first.*", "n_copies"
    )


def _summarize_parts(hashed_turns: DataFrame) -> DataFrame:
    """Compute `n_turns` and `loss_spans` for each conversation part."""
    parts = hashed_turns.groupBy(*_CONVERSATION_KEY, "part").agg(
        expr("int(count(*)) AS n_turns"),
        expr("min(end - n_chars) AS origin"),
        expr(
            "sort_array(collect_list(struct(end - 1 AS stop, n_trained)) FILTER (WHERE n_trained >= 0)) AS spans"
        ),
    )
    span_expr = "struct(int(span.stop - span.n_trained - origin) AS start, int(span.stop - origin) AS end)"
    return parts.selectExpr(
        *_CONVERSATION_KEY,
        "part",
        "n_turns",
        f"transform(spans, span -> {span_expr}) AS loss_spans",
    )
