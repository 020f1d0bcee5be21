"""Test skew-resistant lookup joins, row replication and connected components."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hazecast.llm.components import connected_components
from hazecast.llm.joins import lookup_join, repeat_rows, apply_copy_counts
from hazecast.sources.workspace import intermediate_tables
from tests.llm.support import documents, count_rows_by


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, large_tables, how
):
    skewed_df = spark.range(90).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 99 ELSE nullif(id, 5) END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    result = lookup_join(skewed_df, lookup_df, "key", how)
    assert count_rows_by(result, "id", "value") == count_rows_by(
        skewed_df.join(lookup_df, "key", how), "id", "value"
    )
    assert result.where("key = 1").select(spark_partition_id()).distinct().count() > 1


def test_repeat_rows_handles_zero_one_and_large_counts(spark):
    result = repeat_rows(spark.createDataFrame([(0,), (1,), (9000,)], "n INT"), "n")
    assert count_rows_by(result, "n", "repeat") == Counter(
        [(1, 0), *((9000, i) for i in range(9000))]
    )


def test_copy_counts_set_total_rows_per_key(spark):
    docs = documents(
        spark, [dict(doc_id=doc_id, text="x") for doc_id in (1, 2, 3, 3, 3, 4, 4, 5)]
    )
    copy_counts = [(1, 1, 0), (2, 1, 3), (3, 3, 2), (4, 2, 0)]
    result = apply_copy_counts(
        docs,
        col("doc_id"),
        spark.createDataFrame(copy_counts, "key LONG, n_rows LONG, copies LONG"),
    )
    assert result.columns == docs.columns
    assert count_rows_by(result, "doc_id") == {(2,): 3, (3,): 2, (5,): 1}


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_sorted_chain_shuffled_chain_and_star(
    spark, links_per_task
):
    chain = list(range(-50, 50))
    shuffled_chain = random.Random(0).sample(range(100, 200), 100)
    star = range(300, 400)
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((leaf, 350) for leaf in star),
    ]
    with intermediate_tables("test") as materialize:
        labels = connected_components(
            spark.createDataFrame(edges, "a LONG, b LONG"), materialize, links_per_task
        )
        assert dict(labels.collect()) == {
            node: min(component)
            for component in (chain, shuffled_chain, star)
            for node in component
        }
