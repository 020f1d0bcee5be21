"""Tests for label generation, train/test splits, sampling and approximate imputation."""

import math

import numpy as np
import pandas as pd
import pytest

from hazecast.operators import labels, training_data
from hazecast.operators.history import city_histories
from hazecast.plans import analysis
from hazecast.plans import training_data as plans
from hazecast.plans.common_sql import CURRENT_ROWS
from hazecast.plans.training_data_sql import SAMPLE_POPULATION, TRAINING_MATRIX
from hazecast.schemas import NUMERIC_COLUMNS, POLLUTANTS, TARGETS, WEATHER_COLUMNS
from hazecast.sources.tables import Tables
from tests.support import (
    to_sorted_pandas,
    assert_same_rows,
    run_reference_sql,
    groups_limited_to,
    hour,
    records,
    make_feature_df,
)

KEY = ["city", "horizon", "ts"]


def test_targets_are_forward_window_means(spark, either_route):
    rows = [
        dict(city=city, ts=hour(i), us_aqi=float(i), target_aqi_d1=-1.0)
        for city in "AB"
        for i in range(96)
    ]
    histories = city_histories(make_feature_df(spark, rows[:-1]))
    row_based = records(histories.map(labels.with_shifted_targets).rows, "city", "ts")
    time_based = records(histories.apply(labels.targets_by_time), "city", "ts")

    assert [row_based[0][name] for name in TARGETS] == [35.5, 59.5, 83.5]
    assert [
        sum(row[name] is not None for row in row_based[:96]) for name in TARGETS
    ] == [49, 25, 1]
    assert {(row["recomputed"], row["target_aqi_d1"]) for row in row_based[96:]} == {
        (False, -1)
    }
    assert [[row[name] for name in TARGETS] for row in time_based[:96]] == [
        [row[name] for name in TARGETS] for row in row_based[:96]
    ]


def test_outlier_does_not_affect_precision_of_later_time_based_targets(spark):
    features_df = make_feature_df(spark, [dict(us_aqi=1e20), *[dict(us_aqi=0.1)] * 48])
    assert records(city_histories(features_df).apply(labels.targets_by_time), "ts")[0][
        "target_aqi_d1"
    ] == pytest.approx(0.1)


def test_random_split_preserves_rows_and_holds_out_20_percent(spark, toy_dir):
    split_table = plans.train_test_split(spark, toy_dir).toArrow()
    assert_same_rows(
        split_table.drop_columns("split"),
        run_reference_sql(TRAINING_MATRIX, toy_dir).select([*KEY, "label"]),
    )
    split_pdf = to_sorted_pandas(split_table)
    for keys in (["horizon"], ["city", "horizon"], [split_pdf.ts.dt.date, "horizon"]):
        for _, group in split_pdf.groupby(keys):
            assert (
                abs((group.split == "test").sum() - len(group) / 5)
                <= 2.5 * math.sqrt(len(group)) + 1
            )


def test_splits_are_independent_of_partitioning_and_values(spark, toy_dir):
    def compute_splits(features_df):
        matrix = training_data.training_matrix(features_df)
        exact_split_df = matrix.map(
            training_data.with_exact_split
        ).rows.withColumnRenamed("split", "exact")
        return (
            training_data.with_random_split(exact_split_df)
            .select(*KEY, "split", "exact")
            .toArrow()
        )

    features_df = Tables(spark, toy_dir).feature_store
    baseline = compute_splits(features_df)
    with groups_limited_to(spark, 200):
        assert_same_rows(
            compute_splits(
                features_df.repartition(5).withColumn("us_aqi", features_df.us_aqi * 2)
            ),
            baseline,
        )
    for _, group in to_sorted_pandas(baseline).groupby(["city", "horizon"]):
        assert (group.exact == "test").sum() == math.ceil(len(group) / 5)


def test_feature_sample_is_uniform_over_oldest_prepared_rows(spark, toy_dir):
    sample = plans.feature_sample(spark, toy_dir).toArrow()
    with groups_limited_to(spark, 40):
        assert_same_rows(plans.feature_sample(spark, toy_dir), sample)

    sample = to_sorted_pandas(sample)
    population = to_sorted_pandas(run_reference_sql(SAMPLE_POPULATION, toy_dir))
    groups = population.groupby(["city", "horizon"]).ts
    matched = sample[KEY].merge(
        population.assign(
            n_prepared=groups.transform("size"), age=groups.rank(pct=True)
        )
    )
    pd.testing.assert_frame_equal(sample, matched[sample.columns], check_dtype=False)
    assert (
        sample.groupby(["city", "horizon"])
        .ts.nunique()
        .equals(groups.size().clip(upper=100))
    )
    assert abs((matched.age <= 0.5).sum() - (matched.age > 0.5).sum()) <= 6 * math.sqrt(
        len(matched)
    )


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_pooled_fill_imputes_one_approximate_median_per_column(spark, toy_dir):
    imputed = to_sorted_pandas(plans.approx_pooled_fill(spark, toy_dir))
    source = to_sorted_pandas(run_reference_sql(CURRENT_ROWS, toy_dir))
    columns = [*WEATHER_COLUMNS, *POLLUTANTS]
    assert list(imputed.n_filled) == list(source[columns].isna().sum(axis=1))
    for name in columns:
        is_missing = source[name].isna()
        assert imputed[name][~is_missing].equals(source[name][~is_missing])
        assert imputed[name][is_missing].nunique(dropna=False) == is_missing.any()
        if is_missing.any():
            assert_near_quantile(
                imputed[name][is_missing].iloc[0], source[name].dropna(), 0.5
            )


def test_pooled_fill_falls_back_to_zero(spark):
    imputed_df = training_data.fill_with_pooled_medians(
        make_feature_df(spark, [dict(ozone=math.nan, pm10=3.0)]), ["ozone", "pm10"]
    )
    assert [
        (row["ozone"], row["pm10"], row["n_filled"]) for row in records(imputed_df)
    ] == [(0, 3, 1)]


def test_approx_feature_profile_is_within_error_bounds(spark, toy_dir):
    profile = {
        row["feature"]: row
        for row in records(analysis.approx_feature_profile(spark, toy_dir))
    }
    source = to_sorted_pandas(run_reference_sql(CURRENT_ROWS, toy_dir))
    assert set(profile) == set(NUMERIC_COLUMNS)
    assert list(profile.pop("target_aqi_d3").values()) == [
        "target_aqi_d3",
        0,
        *[None] * 6,
        0,
    ]
    for name, row in profile.items():
        values = source[name].dropna()
        exact_stats = [
            row[statistic]
            for statistic in ("n_values", "min_value", "max_value", "mean_value")
        ]
        assert np.allclose(
            exact_stats, [len(values), values.min(), values.max(), values.mean()]
        )
        assert abs(row["n_distinct"] - values.nunique()) <= max(
            1, 0.1 * values.nunique()
        )
        for percentile in (25, 50, 75):
            assert_near_quantile(row[f"p{percentile}"], values, percentile / 100)


def test_time_based_and_row_based_targets_match_with_extreme_values(
    spark, either_route
):
    outliers = {("A", 60): 1e30, ("B", 40): 9e23, ("B", 41): 9e23}
    rows = [
        dict(city=c, ts=hour(i), us_aqi=outliers.get((c, i), i + 0.1))
        for c in "AB"
        for i in range(130)
    ]
    histories = city_histories(make_feature_df(spark, rows))
    columns = ["city", "ts", *TARGETS]
    time_based_df = histories.apply(labels.targets_by_time)
    row_based_df = histories.map(labels.with_shifted_targets).rows
    assert_same_rows(time_based_df.select(*columns), row_based_df.select(*columns))
