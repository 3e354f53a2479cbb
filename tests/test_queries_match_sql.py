"""Run each query on the test datasets and compare it with its DuckDB reference SQL, if any."""

from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from billfold.plans.catalog import has_sql, named_queries
from tests.helpers import (
    SMALL_TASK_CONF,
    assert_tables_equal,
    configured,
    expected_rows,
)

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


class QueryRun(NamedTuple):
    data_dir: str
    results: dict[str, Future]


def run_selected_queries(spark, request, data_dir: str) -> QueryRun:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        names = [test.callspec.params["name"] for test in tests]
        return QueryRun(
            data_dir, {name: pool.submit(run_query, name) for name in names}
        )


@pytest.fixture(scope="module")
def sample_run(spark, request, sample_dir):
    return run_selected_queries(spark, request, sample_dir)


@pytest.fixture(scope="module")
def awkward_run(spark, request, awkward_dir):
    with configured(spark, SMALL_TASK_CONF):
        return run_selected_queries(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def empty_run(spark, request, empty_dir):
    return run_selected_queries(spark, request, empty_dir)


@pytest.fixture(scope="module")
def blank_run(spark, request, blank_dir):
    return run_selected_queries(spark, request, blank_dir)


def assert_matches_sql(run: QueryRun, name: str) -> None:
    assert_tables_equal(run.results[name].result(), expected_rows(run.data_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_run, name):
    assert_matches_sql(sample_run, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_across_many_tasks(awkward_run, name):
    assert_matches_sql(awkward_run, name)
    assert len(awkward_run.results[name].result()) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_null_rows(blank_run, name):
    if has_sql(name):
        assert_matches_sql(blank_run, name)
    else:
        assert len(blank_run.results[name].result()) <= 1
