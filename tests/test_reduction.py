"""Tests for tree reduction at different tree depths."""

import numpy as np
import pytest

from hazecast.operators.reduction import tree_sum


@pytest.mark.parametrize("fan_in", [3, 256])
def test_tree_sum_counts_each_partition_once_and_handles_empty_partitions(
    spark, fan_in
):
    df = spark.range(0, 1000, numPartitions=11).where("id >= 200")
    total = tree_sum(
        df,
        lambda batches: (np.bincount(batch["id"].to_numpy() % 4) for batch in batches),
        fan_in,
    )
    assert list(total) == [200] * 4
