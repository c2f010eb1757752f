"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from needscope.catalog import discover_jobs
from needscope.definitions import load_sql_definitions
from tests.support import assert_same_table, run_sql

QUERIES = discover_jobs()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Queries run concurrently because a small one leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["data_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_table(
        results.pop((name, data_dir)).result(), run_sql(data_dir, SQL_DEFINITIONS[name])
    )
