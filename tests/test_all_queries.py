"""Test every catalog query on typical, edge-case and empty tables.

Small queries spend most of their time in single-threaded planning, so the selected cases of a class
run concurrently, and each test then reports the result of its own query.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest

from funnelhouse.operators import timeline
from funnelhouse.plans.catalog import all_plans
from funnelhouse.session import temporary_setting
from tests.support import SMALL_ROW_COUNT, assert_matches_sql, executed_plans


def run_selected_queries(request, check) -> dict[str, Future]:
    items = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in items]
        return {name: pool.submit(check, name) for name in names}


def compare_with_sql(request, spark, data_dir) -> dict[str, Future]:
    def check_query(name: str) -> None:
        assert_matches_sql(all_plans()[name](spark, data_dir), name, data_dir)

    return run_selected_queries(request, check_query)


@pytest.fixture(scope="class")
def typical(request, spark, data_dir):
    return compare_with_sql(request, spark, data_dir)


@pytest.fixture(scope="class")
def plans():
    with executed_plans() as recorded:
        yield recorded


@pytest.fixture(scope="class")
def awkward(request, spark, awkward_dir, plans):
    with (
        temporary_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"),
        mock.patch.object(timeline, "HOT_KEY_ROWS", SMALL_ROW_COUNT),
    ):
        return compare_with_sql(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def empty(request, spark, empty_dir, plans):
    return run_selected_queries(
        request, lambda name: all_plans()[name](spark, empty_dir).collect()
    )


def assert_no_cross_joins_or_row_udfs(plans: list[str]) -> None:
    forbidden = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    assert (
        plans
        and [plan for plan in plans if any(node in plan for node in forbidden)] == []
    )


@pytest.mark.parametrize("name", all_plans())
class TestEmptyTables:
    def test_query_runs_without_cross_joins_or_row_udfs(self, empty, plans, name):
        rows = empty[name].result()
        assert_no_cross_joins_or_row_udfs(plans)
        assert len(rows) == {"raw_column_profile": 19, "publish_serving_tables": 3}.get(
            name, 0
        )
