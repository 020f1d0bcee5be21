"""Tests comparing every plan that can be expressed in SQL with its reference query.

On small tables, overhead between stages dominates runtime, so the plans run concurrently before their tests.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    all_plans,
    assert_same_rows,
    run_reference_sql,
    groups_limited_to,
    get_snapshot_path,
)

PLANS = [pytest.param(plan, sql, id=plan.__name__) for plan, sql in all_plans() if sql]


def run_selected_plans(
    request: pytest.FixtureRequest, spark, data_dir: str
) -> dict[Callable, Future]:
    plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            plan: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), plan)
            for plan in plans
        }


@pytest.fixture(scope="module")
def generated_results(request, spark) -> dict[Callable, Future]:
    return run_selected_plans(request, spark, get_snapshot_path("sf0.01"))


@pytest.fixture(scope="module")
def toy_results(request, spark, toy_dir) -> dict[Callable, Future]:
    with groups_limited_to(spark, 40):
        return run_selected_plans(request, spark, toy_dir)


@pytest.mark.parametrize(("plan", "sql"), PLANS)
def test_plan_matches_sql_on_generated_snapshot(generated_results, plan, sql):
    expected = run_reference_sql(sql, get_snapshot_path("sf0.01"))
    assert expected.num_rows > 0
    assert_same_rows(generated_results[plan].result(), expected)


@pytest.mark.parametrize(("plan", "sql"), PLANS)
def test_plan_matches_sql_on_edge_cases_with_skewed_groups(
    toy_results, toy_dir, plan, sql
):
    expected = run_reference_sql(sql, toy_dir)
    assert expected.num_rows > 0
    assert_same_rows(toy_results[plan].result(), expected)
