"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import udf

from hazecast.jobs import analysis as reports
from hazecast.operators.forecast import hourly_inputs
from hazecast.operators.history import scan_range
from hazecast.plans import analysis, forecasts, ingest, store, training_data
from tests.support import groups_limited_to, hour, locations, make_feature_df
from tests.toy_snapshot import BUSY


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "plan",
    [
        training_data.training_matrix,
        training_data.time_ordered_split,
        training_data.feature_sample,
        analysis.aqi_histogram,
        analysis.aqi_correlations,
        analysis.leakage_audit,
        forecasts.history_summary,
    ],
)
def test_non_skewed_cities_are_shuffled_once(spark, toy_dir, plan_of, plan):
    assert get_shuffle_keys(plan_of(plan(spark, toy_dir))) == [["city"]]


def test_skewed_city_is_excluded_from_shuffle_by_city(spark, toy_dir, plan_of):
    with groups_limited_to(spark, 500):
        plan = plan_of(training_data.rolling_mean_24(spark, toy_dir))
    assert f"Not(EqualTo(city,{BUSY}))" in plan
    assert ["city", "_chunk"] in get_shuffle_keys(plan)


def test_payloads_are_shuffled_once_and_parsed_once(spark, toy_dir, plan_of):
    plan = plan_of(ingest.payload_features(spark, toy_dir))
    assert get_shuffle_keys(plan) == [["payload_id"]]
    assert plan.count("parseJson") == 1


def test_scans_prune_columns_and_push_down_filters(spark, toy_dir, plan_of):
    pruned_schema = "ReadSchema: struct<row_id:bigint,city:string,ts:timestamp,written_at:timestamp,us_aqi:double>"
    assert pruned_schema in plan_of(training_data.rolling_mean_24(spark, toy_dir))
    assert "body" not in plan_of(ingest.missing_dates(spark, toy_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts",
        plan_of(store.feature_range_scan(spark, toy_dir)),
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts",
        plan_of(forecasts.forecast_hourly(spark, toy_dir)),
    )


def test_merge_prunes_date_partitions_and_broadcasts_only_small_key_sets(
    spark, service, plan_of
):
    df = make_feature_df(
        spark, [dict(ts=hour(0)), dict(ts=hour(30)), dict(ts=hour(31))]
    )
    keys_df = df.where("row_id = 1").select("city", "ts")
    few_keys_df, many_keys_df = (
        service.adopt(df).store.current_around(keys_df, n_keys, [date(2024, 3, 2)])
        for n_keys in (1, 10**9)
    )
    assert (few_keys_df.count(), many_keys_df.count()) == (1, 2)
    assert "Broadcast" in plan_of(few_keys_df)
    plan = plan_of(many_keys_df)
    assert "Broadcast" not in plan
    assert "row_number(), 1, Partial" in plan
    assert all("/utc_date=2024-03-02/" in path for path in many_keys_df.inputFiles())


def test_store_reads_prune_date_partitions(spark, service, plan_of):
    versions_df = service.adopt(
        make_feature_df(spark, [dict(ts=hour(12 * i)) for i in range(8)])
    ).store.versions()
    scan_df = scan_range(versions_df, hour(24), hour(48))
    assert scan_df.count() == 3
    assert re.search(
        r"PartitionFilters: .*utc_date#\d+ >= 2024-03-02.*utc_date#\d+ <= 2024-03-03",
        plan_of(scan_df),
    )
    inputs_df = hourly_inputs(versions_df, locations(spark, dict(city="A")), hour(48))
    assert re.search(
        r"PartitionFilters: .*utc_date#\d+ >= 2024-03-02", plan_of(inputs_df)
    )


@pytest.mark.parametrize("report", [reports.explore, reports.diagnose])
def test_report_scans_input_once(spark, service, report):
    n_reads = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: n_reads.add(1) or value, "double")
    df = make_feature_df(spark, [dict(us_aqi=float(i)) for i in range(30)]).withColumn(
        "us_aqi", counting_udf("us_aqi")
    )
    report(
        df,
        *([locations(spark)] if report is reports.diagnose else []),
        service.path("report"),
    ).collect()
    assert n_reads.value == 30
