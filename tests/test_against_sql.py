"""Tests that every query with a SQL equivalent returns the same rows and executes only scalable plans."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.plan_text import assert_scalable, inspecting_actions
from tillwatch.cli import QUERY_MODULES, discover_queries

CASES = [
    pytest.param(query, sql, id=query.__name__)
    for module in QUERY_MODULES
    for query in discover_queries(module)
    if (
        sql := getattr(
            importlib.import_module(f"{module.__package__}.sql"),
            query.__name__.upper(),
            None,
        )
    )
]


@pytest.fixture(scope="module")
def started(request, spark):
    """Run the selected SQL comparisons concurrently, because a single case leaves most cores idle."""

    def run_case(query, sql, data_dir):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    cases = {
        item.nodeid: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    with inspecting_actions(assert_scalable):
        yield {
            node_id: pool.submit(
                run_case,
                case["query"],
                case["sql"],
                request.getfixturevalue(case["tables"]),
            )
            for node_id, case in cases.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), CASES)
@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(started, request, query, sql, tables):
    started[request.node.nodeid].result()
