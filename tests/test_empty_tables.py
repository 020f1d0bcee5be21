"""A service that has no data yet is no error."""

from functools import partial

from hazecast.concurrency import run_concurrently
from tests import toy_snapshot
from tests.support import all_plans


def test_every_plan_runs_on_empty_tables(spark, tmp_path):
    folder = toy_snapshot.write(tmp_path, {})

    def n_rows(plan) -> tuple[str, int]:
        return plan.__name__, plan(spark, folder).toArrow().num_rows

    counts = run_concurrently(spark, [partial(n_rows, plan) for plan, _ in all_plans()])
    assert {name: count for name, count in counts if count} == {
        "approx_feature_profile": 19
    }
