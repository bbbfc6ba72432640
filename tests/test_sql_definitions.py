"""Tests that each job with a SQL definition of the same name returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import (
    Rows,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
)
from tillhouse.cli import discover_jobs
from tillhouse.sql_definitions import list_definition_names

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def runs(request, spark, sample, awkward):
    """Run the jobs for all selected tests in a thread pool, since one small job leaves most cores idle."""

    def run_job(name: str, source: str) -> Rows:
        return collect_rows(JOBS[name](spark, source))

    source_dirs = {"sample": sample, "awkward": awkward}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [
        (params["name"], source_dirs[params["source"]]) for params in selected_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in list_definition_names() if name in JOBS]
)
def test_job_matches_sql_definition(runs, source, name):
    assert_rows_equal(runs[name, source].result(), run_sql_definition(name, source))


@pytest.mark.parametrize("name", list_definition_names())
def test_sql_definition_returns_rows_for_edge_case_data(awkward, name):
    assert run_sql_definition(name, awkward)
