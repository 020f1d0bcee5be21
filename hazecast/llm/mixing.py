"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

Sampling a source at a rate of 1.4 gives each document one copy and a 0.4 probability of another. Independent draws
would accumulate error against the target. Instead, documents are rounded in pairs: expected mass, measured in words,
is transferred in a random direction until one document has a full copy or none. This preserves the total mass and
each document's expectation. The unresolved document is paired with the next, and each node of a reduction tree
passes its residual up a level, until each source has a single residual, which is rounded to the nearest integer.

Sampling uses only Spark SQL expressions, and the tree is independent of the input partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hazecast.llm.columns import WORD_PATTERN, cast_id, text_key, clean_text, uniform
from hazecast.llm.joins import lookup_join, repeat_rows, apply_copy_counts
from hazecast.operators.blocks import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    split_into_sorted_blocks,
)
from hazecast.operators.versions import union_all
from hazecast.settings import SEED
from hazecast.sources.workspace import Writer, intermediate_tables, materialize

# Adds a `weight` column to a DataFrame with one row per `source` and its `source_size` in words.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        blocks = split_into_sorted_blocks(
            sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
        )
        spans = blocks.groupBy(BLOCK_COLUMN).agg(
            F.count("*").alias("n_sources"), F.min(POSITION_COLUMN).alias("first_place")
        )
        # This global window only processes one row per partition.
        offset = F.sum("n_sources").over(Window.orderBy(BLOCK_COLUMN)) - col(
            "n_sources"
        )
        ranked = blocks.join(
            broadcast(
                spans.select(BLOCK_COLUMN, (offset - col("first_place")).alias("shift"))
            ),
            BLOCK_COLUMN,
        )
        weight_index = ((col(POSITION_COLUMN) + col("shift")) % len(weights)).cast(
            "int"
        )
        return ranked.select(
            *sources.columns,
            get(lit(list(map(float, weights))), weight_index).alias("weight"),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = SEED,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to sample, from its `doc_id`, `source` and `text`.

    `budget` times the total word count is allocated to sources by weight. Each source is capped at `max_epochs`
    epochs, and any excess is redistributed. Its sampled word count is within half a document of its `target`.

    Returns `source`, `source_size`, `target`, `doc_id`, `text_key`, `size`, `n_rows` and `copies`. Rows with the
    same id, source and text are grouped, and `copies` is the total for all `n_rows`. Null sources and ids are treated
    as ordinary values. Texts are never truncated. Null texts, texts without words and zero-weight sources are never
    sampled. Other columns are ignored, and empty input gives an empty plan.
    """
    if fan_in < 2:
        raise ValueError("A duel needs two documents.")
    word_count = regexp_count(clean_text("text"), lit(WORD_PATTERN)).cast("long")
    with intermediate_tables("mixing") as write_table:
        units = docs.select(
            _document_key().alias("key"), word_count.alias("size")
        ).groupBy("key", "size")
        units = write_table(
            units.agg(F.count("*").alias("n_rows")).select("key.*", "size", "n_rows")
        )
        sources = units.groupBy("source").agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        sources = _with_targets(
            write_table(weighting(write_table(sources))), budget, max_epochs
        )
        # Wrap the join key in a struct to make the join null-safe.
        join_inputs = [
            df.withColumn("source", struct("source")) for df in (units, sources)
        ]
        units = lookup_join(*join_inputs, "source", load="n_units").withColumn(
            "source", col("source.source")
        )

        max_units = sources.agg(F.max("n_units")).first()[0] or 1
        n_levels = next(n for n in count(1) if fan_in**n >= max_units)
        return materialize(
            _round_copy_counts(
                _leaves(units, fan_in, seed), n_levels, fan_in, write_table
            ),
            "mix",
        )


def count_sampled_words(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, with its sampled words in `taken`. Duplicates split copies evenly."""
    copies = expr("(copies + repeat) DIV n_rows")
    expanded = repeat_rows(plan, "n_rows").withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    return expanded.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Resample `docs` using the copy counts from `plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weighting, budget, max_epochs, seed)
    return apply_copy_counts(
        docs,
        _document_key(),
        plan.withColumn("key", struct("source", "doc_id", "text_key")),
    )


def _document_key() -> Column:
    source = col("source").cast("string")
    return struct(
        source.alias("source"),
        cast_id("doc_id").alias("doc_id"),
        text_key("text").alias("text_key"),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < cap)
        n_uncapped, uncapped_weight, capped_words, total_words = sources.agg(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, weight.cast("decimal(38, 18)"))),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0)),
            F.sum("source_size"),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn(
                "target", least(cap, greatest(weight * words_per_weight, lit(0.0)))
            )
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - capped_words) / float(uncapped_weight),
        )
        prev_n_uncapped = n_uncapped


def _leaves(units: DataFrame, fan_in: int, seed: int) -> DataFrame:
    """Assign each document its guaranteed copies, its fractional remainder as `mass` in words, and a random leaf."""
    expected = when(
        col("size") > 0, col("target") / col("source_size") * col("n_rows")
    ).otherwise(0.0)
    doc_hash = xxhash64("doc_id", "text_key", lit(seed))
    unit = struct(
        doc_hash.alias("draw"),
        "doc_id",
        "text_key",
        "size",
        "n_rows",
        floor(expected).alias("copies"),
    )
    return units.select(
        struct("source", "source_size", "target").alias("source"),
        pmod(doc_hash, ceil(col("n_units") / fan_in)).alias("node"),
        unit.alias("unit"),
        ((expected - floor(expected)) * col("size")).alias("mass"),
    )


def _round_copy_counts(
    unresolved: DataFrame, n_levels: int, fan_in: int, write_table: Writer
) -> DataFrame:
    resolved = []
    for level in range(n_levels):
        sampled = write_table(_sample_within_nodes(unresolved, level))
        resolved.append(sampled.where("NOT residual"))
        unresolved = sampled.where("residual").withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
    units = union_all([*resolved, unresolved]).select("source.*", "unit.*", "mass")
    return units.withColumn("copies", expr("copies + if(2 * mass > size, 1, 0)")).drop(
        "draw", "mass"
    )


def _pivotal_state(
    index: Column, size: Column, mass: Column, selected: Column
) -> Column:
    """Build the accumulator: a node's current unresolved member and the indices selected for an extra copy."""
    return struct(
        index.alias("place"),
        size.alias("size"),
        mass.alias("mass"),
        selected.alias("filled"),
    )


def _pivotal_step(holder: Column, rival: Column) -> Column:
    total_mass = holder["mass"] + rival["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected = array_append(holder["filled"], recipient["place"])
        recipient_full_state = _pivotal_state(
            donor["place"], donor["size"], total_mass - recipient["size"], selected
        )
        donor_empty_state = _pivotal_state(
            recipient["place"], recipient["size"], total_mass, holder["filled"]
        )
        return when(total_mass >= recipient["size"], recipient_full_state).otherwise(
            donor_empty_state
        )

    # `holder` ends with one of these two masses, with probabilities that preserve its expected mass.
    max_mass = least(total_mass, holder["size"])
    min_mass = total_mass - least(total_mass, rival["size"])
    holder_gains = rival["coin"] * (max_mass - min_mass) < holder["mass"] - min_mass
    return when(holder_gains, transfer_mass(holder, rival)).otherwise(
        transfer_mass(rival, holder)
    )


def _sample_within_nodes(units: DataFrame, level: int) -> DataFrame:
    """Round each row's `mass` to zero or a full copy by pivotal sampling, leaving at most one `residual` per node."""
    nodes = units.groupBy("source", "node").agg(
        sort_array(collect_list(struct("unit", "mass"))).alias("members")
    )

    def to_candidate(member: Column, index: Column) -> Column:
        unit = member["unit"]
        random_value = uniform(member["unit"]["draw"], lit(level))
        size = unit["size"].cast("double")
        mass = member["mass"]
        return struct(
            index.alias("place"),
            size.alias("size"),
            mass.alias("mass"),
            random_value.alias("coin"),
        )

    initial_state = _pivotal_state(
        lit(-1), lit(0.0), lit(0.0), array().cast("array<int>")
    )
    nodes = nodes.withColumn(
        "end",
        aggregate(transform("members", to_candidate), initial_state, _pivotal_step),
    )

    def resolve_member(member: Column, index: Column) -> Column:
        is_residual = index == col("end.place")
        is_selected = array_contains("end.filled", index)
        mass = (
            when(is_residual, col("end.mass"))
            .when(is_selected, member["unit"]["size"])
            .otherwise(0.0)
        )
        return struct(
            member["unit"].alias("unit"),
            mass.alias("mass"),
            is_residual.alias("residual"),
        )

    return nodes.select("source", "node", inline(transform("members", resolve_member)))
