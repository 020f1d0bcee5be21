"""Test source mixing targets against a reference calculation, and verify the guarantees of pivotal rounding."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import array, length, lit, xxhash64

from hazecast.llm import queries
from hazecast.llm.columns import text_key, uniform
from hazecast.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mix,
    cyclic_weights,
    count_sampled_words,
)
from tests.llm.support import documents, read_snapshot_table, count_rows_by, words
from tests.support import to_sorted_pandas, records, get_snapshot_path


def compute_source_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((5, 2, 1)),
        )
    )
    capped = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(rows: list[dict], result: list[dict]) -> None:
    sizes_by_source = defaultdict(list)
    sampled_words = Counter()
    for row in rows:
        sizes_by_source[row["source"]].append(len(words(row["text"])))
    targets = compute_source_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    expected = Counter((row["doc_id"], len(words(row["text"]))) for row in rows)
    assert Counter((row["doc_id"], row["size"]) for row in result) == expected
    for row in result:
        assert (row["source_size"], row["target"]) == (
            sum(sizes_by_source[row["source"]]),
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes) / 2 + 1e-6
        for source, sizes in sizes_by_source.items()
    )


def test_query_samples_each_source_within_half_a_document_of_target(spark):
    assert_mix_matches_targets(
        read_snapshot_table("documents"),
        records(queries.source_mix(spark, get_snapshot_path("sf0.01"))),
    )


def test_edge_case_rows_and_sources_with_deep_tree(spark, large_tables):
    sources = cycle(["b", "hot", "B", "hot", None, "é", "hot", "", "😀", "～"])
    rows = [
        dict(doc_id=i, text="w " * (i % 17), source=source)
        for i, source in zip(range(200), sources)
    ]
    rows += [dict(doc_id=None, text="no id", source="b")] * 30 + [
        dict(doc_id=900, text=None, source="wordless")
    ]
    rows += [dict(doc_id=901, text="long\t" * 300_000, source="a")]
    plan = plan_mix(
        documents(spark, rows), cyclic_weights((5, 2, 1)), budget=1.5, fan_in=4
    )
    assert_mix_matches_targets(rows, records(count_sampled_words(plan)))


def test_sampling_is_independent_of_document_length_and_partitioning(spark):
    docs = documents(
        spark, [dict(text="w " * (1 + 19 * (i % 2)), source="s") for i in range(4000)]
    )
    plans = (
        plan_mix(df, fixed_weights({"s": 1}), budget=0.3)
        for df in (docs, docs.repartition(7))
    )
    result, repartitioned_result = (
        to_sorted_pandas(count_sampled_words(plan)) for plan in plans
    )
    assert result.equals(repartitioned_result)
    assert list(result.groupby("size").copies.mean()) == pytest.approx(
        [0.3, 0.3], abs=0.035
    )
    assert result.taken.sum() == pytest.approx(0.3 * 42_000, abs=10)


def reference_pivotal_rounding(
    units: list[dict], probability: float, fan_in: int
) -> list[int]:
    """Return each unit's copy count. Each pairwise step transfers as many words as possible, preserving expected values."""
    mass = {unit["doc_id"]: probability * unit["size"] for unit in units}
    undecided = [(unit["draw"] % -(-len(units) // fan_in), unit) for unit in units]
    for level in range(len(units[0]["coins"])):
        pivots = {}
        for node, candidate in sorted(undecided, key=lambda entry: entry[1]["draw"]):
            if (pivot := pivots.setdefault(node, candidate)) is candidate:
                continue
            a, b = pivot["doc_id"], candidate["doc_id"]
            gain = min(pivot["size"] - mass[a], mass[b])
            loss = min(mass[a], candidate["size"] - mass[b])
            pivot_gains = candidate["coins"][level] * (gain + loss) < loss
            recipient, donor, amount = (
                (pivot, candidate, gain) if pivot_gains else (candidate, pivot, loss)
            )
            mass[recipient["doc_id"]] += amount
            mass[donor["doc_id"]] -= amount
            pivots[node] = (
                donor if mass[recipient["doc_id"]] == recipient["size"] else recipient
            )
        undecided = [(node // fan_in, unit) for node, unit in pivots.items()]
    return [int(2 * mass[unit["doc_id"]] > unit["size"]) for unit in units]


def test_tree_rounding_matches_reference_with_same_random_draws(spark):
    docs = documents(
        spark, [dict(text="w " * (1 + i * i % 23), source="s") for i in range(120)]
    )
    doc_hash = xxhash64("doc_id", text_key("text"), lit(7))
    random_draws = array(*(uniform(doc_hash, lit(level)) for level in range(3)))
    units = docs.select(
        "doc_id",
        (length("text") / 2).alias("size"),
        doc_hash.alias("draw"),
        random_draws.alias("coins"),
    )
    result = records(
        plan_mix(docs, fixed_weights({"s": 1}), budget=0.375, seed=7, fan_in=5),
        "doc_id",
    )
    assert [row["copies"] for row in result] == reference_pivotal_rounding(
        records(units, "doc_id"), 0.375, 5
    )


def test_mix_sources_upsamples_downsamples_and_preserves_columns(spark):
    counts = {"rare": 5, "common": 40, "unwanted": 5}
    docs = documents(
        spark,
        [
            dict(text="a b", source=source)
            for source, n in counts.items()
            for _ in range(n)
        ],
    )
    mixed = mix_sources(
        docs, fixed_weights({"rare": 9, "common": 1}), budget=0.8, max_epochs=3
    )
    assert mixed.columns == docs.columns and count_rows_by(mixed, "source") == {
        ("rare",): 15,
        ("common",): 25,
    }
