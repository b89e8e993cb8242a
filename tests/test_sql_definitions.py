"""Check that each query with an SQL definition matches it exactly, without cross joins or row-at-a-time Python UDFs.

Each query runs on the sample fleet with default limits, and on the edge-case fleet (``awkward_fleet``) with limits
lowered so that nearly every group is treated as large.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark import inheritable_thread_target

from fleetvitals.queries import discover_queries
from fleetvitals.sql_definitions import definition, list_definition_files
from tests.comparison import assert_matches_sql, plan_of, recorded_plans
from tests.faults import tiny_limits

SQL_DEFINED_QUERIES = [
    name for name in discover_queries() if name in list_definition_files()
]
FORBIDDEN_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[str]]:
    """Capture the plans of all intermediate writes made by the queries under test."""
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module", params=["sample_fleet", "awkward_fleet"])
def comparisons(request, spark, written_plans) -> dict[str, Future]:
    """Compare each selected query with its SQL definition and return the completed futures by query name.

    Comparisons run concurrently because a single small query leaves most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> str:
        result = discover_queries()[name](spark, data_dir)
        assert_matches_sql(result, definition(name), data_dir)
        return plan_of(result)

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = {
        item.callspec.params["name"]
        for item in module_tests
        if "name" in item.callspec.params
    }
    limits = tiny_limits() if request.param == "awkward_fleet" else nullcontext()
    with limits, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(compare), name)
            for name in sorted(selected_queries)
        }


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(comparisons, name):
    assert not FORBIDDEN_PLAN_NODES.search(comparisons[name].result())


def test_intermediate_writes_have_no_forbidden_plan_nodes(comparisons, written_plans):
    assert not [plan for plan in written_plans if FORBIDDEN_PLAN_NODES.search(plan)]
