"""Check built-in queries against their reference SQL and verify invariants of their plans.

Queries this small leave most cores idle, so each class runs its queries concurrently and its tests
report the outcomes.
"""

import sys
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.helpers import (
    assert_matches_sql,
    cluster_conditions,
    losing_executors,
    recording_plans,
)
from tremorcast.cli import available_queries

QUERIES = available_queries()
SQL = {
    name: text
    for name, query in QUERIES.items()
    if (text := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def run_checks_concurrently(request, check):
    """Run `check` on each query selected in the test class and return completed futures by name."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = filter(
        None, (item.callspec.params.get("name") for item in selected_tests)
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in query_names}


class TestOnOrdinaryData:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, medium_data):
        def check_query(name):
            assert_matches_sql(
                QUERIES[name](spark, medium_data), medium_data, SQL[name]
            )

        return run_checks_concurrently(request, check_query)

    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnOddRowsAsOnACluster:
    @pytest.fixture(scope="class")
    @classmethod
    def run(cls, request, spark, odd_data):
        def check_query(name):
            assert_matches_sql(QUERIES[name](spark, odd_data), odd_data, SQL[name])

        with cluster_conditions(spark), recording_plans(spark) as plans:
            return SimpleNamespace(
                outcomes=run_checks_concurrently(request, check_query), plans=plans
            )

    @pytest.mark.parametrize("name", SQL)
    def test_matches_reference_sql(self, run, name):
        run.outcomes[name].result()

    @pytest.mark.parametrize("operator", UNSCALABLE_OPERATORS)
    def test_plans_avoid_unscalable_operator(self, run, operator):
        assert len(run.plans) >= len(run.outcomes)
        assert not [plan for plan in run.plans if operator in plan]


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, empty_data):
        def check_query(name):
            result_df = QUERIES[name](spark, empty_data)
            if name in SQL:
                assert_matches_sql(result_df, empty_data, SQL[name])
            else:
                assert result_df.isEmpty()

        return run_checks_concurrently(request, check_query)

    @pytest.mark.parametrize("name", QUERIES)
    def test_handles_empty_input(self, outcomes, name):
        outcomes[name].result()


@pytest.mark.parametrize(
    "name",
    ["publish_serving_table", "feed_state_months", "high_risk_regions", "lookup_as_of"],
)
def test_results_survive_executor_loss(spark, odd_data, as_on_a_cluster, name):
    with losing_executors(spark):
        result_df = QUERIES[name](spark, odd_data)
    assert_matches_sql(result_df, odd_data, SQL[name])
