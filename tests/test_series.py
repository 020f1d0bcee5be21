"""Tests for split and unsplit series operations against a Python reference, and for skew handling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, count, spark_partition_id

from hazecast.operators import crowding
from hazecast.operators.blocks import BLOCK_COLUMN, split_into_sorted_blocks
from hazecast.operators.crowding import HotKeys
from hazecast.operators.series import Series, SeriesSet, SplitSeries
from tests.support import groups_limited_to, records, table

SIZES = {"burst": 300, "long": 90, "gaps": 40, "empty": 12, "small": 5, "single": 1}


def make_groups() -> dict[str, list[tuple[int, float | None]]]:
    rng = random.Random(1)
    groups = {}
    for name, size in SIZES.items():
        timestamps = (
            [*range(size - 1), 10**12]
            if name == "burst"
            else sorted(rng.sample(range(400), size))
        )
        null_fraction = {"empty": 1, "gaps": 0.9}.get(name, 0.2)
        groups[name] = [
            (ts, None if rng.random() < null_fraction else float(rng.randrange(25)))
            for ts in timestamps
        ]
    return dict(sorted(groups.items()))


GROUPS = make_groups()


@pytest.fixture
def rows(spark):
    shuffled_rows = [
        dict(key=key, at=ts, value=value)
        for key, points in GROUPS.items()
        for ts, value in points
    ]
    random.Random(2).shuffle(shuffled_rows)
    return table(spark, "key STRING, at BIGINT, value DOUBLE", shuffled_rows)


@pytest.fixture
def series(rows, either_route) -> SeriesSet:
    return SeriesSet.of(rows, ["key"], ["at"])


def found(df, column: str) -> list:
    return [row[column] for row in records(df, "key", "at")]


def expected(reference_fn) -> list:
    """Return `reference_fn(points, i)` for each row of each group, ordered by key and time."""
    return [
        reference_fn(points, i)
        for points in GROUPS.values()
        for i in range(len(points))
    ]


def non_null_values(points) -> list[float]:
    return [value for _, value in points if value is not None]


def test_row_numbering(series):
    assert found(series.map(lambda part: part.numbered("no")).rows, "no") == expected(
        lambda _, i: i + 1
    )


def test_first_and_last_rows(series):
    assert found(series.map(lambda part: part.first(6, "no")).rows, "at") == [
        ts for points in GROUPS.values() for ts, _ in points[:6]
    ]
    last_df = series.map(lambda part: part.last(6, "no")).rows
    assert found(last_df, "at") == [
        ts for points in GROUPS.values() for ts, _ in points[-6:]
    ]
    assert found(last_df, "no") == [
        row_no
        for points in GROUPS.values()
        for row_no in range(min(6, len(points)), 0, -1)
    ]


@pytest.mark.parametrize(("before", "after"), [(1, 1), (23, 0), (2, 30)])
def test_window_frames_span_block_boundaries(series, before, after):
    def collect_neighbours(df, window):
        return df.withColumn(
            "near", collect_list("at").over(window.rowsBetween(-before, after))
        )

    result_df = series.map(
        lambda part: part.with_neighbours(
            collect_neighbours, before=before, after=after
        )
    ).rows
    assert found(result_df, "near") == expected(
        lambda points, i: [ts for ts, _ in points[max(0, i - before) : i + after + 1]]
    )


def test_with_previous_finds_last_non_null_value_with_unbounded_lookback(series):
    result_df = series.map(lambda part: part.with_previous({"previous": "value"})).rows
    assert found(result_df, "previous") == expected(
        lambda points, i: [None, *non_null_values(points[:i])][-1]
    )


def test_running_sums_and_maxima(series):
    sums_df = series.map(lambda part: part.with_running_sums(["value"])).rows
    assert found(sums_df, "value") == expected(
        lambda points, i: sum(non_null_values(points[: i + 1]))
    )
    maxima_df = series.map(lambda part: part.with_running_maxima(["value"])).rows
    assert found(maxima_df, "value") == expected(
        lambda points, i: max(non_null_values(points[: i + 1]), default=None)
    )


def test_totals_and_medians(series):
    result_df = series.map(
        lambda part: part.with_totals({"n": count("value")}).with_medians(
            {"mid": col("value")}
        )
    ).rows
    assert found(result_df, "n") == expected(
        lambda points, _: len(non_null_values(points))
    )
    assert found(result_df, "mid") == expected(
        lambda points, _: (
            np.median(non_null_values(points)) if non_null_values(points) else None
        )
    )


def test_quantiles_are_exact(series):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    quantile_columns = {"of_value": col("value"), "of_at": col("at")}
    summaries = records(
        series.apply(
            lambda part: part.summary(
                [count("*").alias("n")], quantile_columns, probabilities
            )
        ),
        "key",
    )
    assert [row["n"] for row in summaries] == [
        len(points) for points in GROUPS.values()
    ]
    for row, points in zip(summaries, GROUPS.values()):
        assert row["of_at"] == pytest.approx(
            np.quantile([ts for ts, _ in points], probabilities)
        )
        assert row["of_value"] == (
            pytest.approx(np.quantile(non_null_values(points), probabilities))
            if non_null_values(points)
            else None
        )


def test_only_hot_keys_are_split(spark, rows):
    assert [type(part) for part in SeriesSet.of(rows, ["key"], ["at"]).parts] == [
        Series
    ]
    with groups_limited_to(spark, 40):
        unsplit_series, split_series = SeriesSet.of(rows, ["key"], ["at"]).parts
    assert (type(unsplit_series), type(split_series)) == (Series, SplitSeries)
    assert set(found(split_series.rows, "key")) == {"burst", "long"}


def test_hot_keys_beyond_named_key_limit_are_split_without_broadcast(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(crowding, "MAX_NAMED_KEYS", 1)
    with groups_limited_to(spark, 7):
        series = SeriesSet.of(rows, ["key"], ["at"])
        assert [(type(part), part.named is None) for part in series.parts] == [
            (SplitSeries, True),
            (SplitSeries, False),
        ]
        result_df = series.map(
            lambda part: part.numbered("no").with_totals({"n": count("*")})
        ).rows
        assert found(result_df, "no") == expected(lambda _, i: i + 1)
        assert found(result_df, "n") == expected(lambda points, _: len(points))


def test_skewed_timestamps_are_split_into_balanced_blocks(spark, rows):
    with groups_limited_to(spark, 7):
        block_sizes_df = (
            split_into_sorted_blocks(rows.where("key = 'burst'"), ["key", "at"])
            .groupBy(BLOCK_COLUMN)
            .count()
        )
        assert max(row["count"] for row in records(block_sizes_df)) < SIZES["burst"] / 5


def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(
    spark, rows
):
    lookup_df = table(
        spark,
        "key STRING, size INT",
        [dict(key=key, size=size) for key, size in SIZES.items() if size > 1],
    )
    with groups_limited_to(spark, 100):
        joined_df = HotKeys.of(rows, ["key"]).join(
            rows, lookup_df.hint("merge"), ["key"], ["at"]
        )
        joined_rows = records(
            joined_df.withColumn("task", spark_partition_id()), "key", "at"
        )
    assert [row["size"] for row in joined_rows] == expected(
        lambda points, _: len(points) if len(points) > 1 else None
    )
    assert len({row["task"] for row in joined_rows if row["key"] == "burst"}) > 4
