"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.plans import get_physical_plan
from tillworks.operators.slicing import MIN_SLICE_ROWS_KEY
from tillworks.plans.expected import expected_sql
from tillworks.plans.registry import discover_batch_jobs

JOBS = discover_batch_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]

UNWANTED_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
JOBS_AT_ONCE = 5


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def outcome(request, spark, folders):
    """Yield a function that returns a job's DataFrame and its rows as an Arrow table.

    Jobs are submitted up front and run concurrently, since one small job leaves most cores idle.
    """

    def run_job(name, dataset):
        session = spark.newSession()
        if dataset == "odd":
            # Lower the threshold so keys with only a few rows count as skewed and get sliced.
            session.conf.set(MIN_SLICE_ROWS_KEY, "3")
        result_df = JOBS[name](session, folders[dataset])
        return result_df, result_df.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(JOBS_AT_ONCE)
    futures = {case: pool.submit(run_job, *case) for case in cases}
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_expected_sql(outcome, folders, name, tables):
    result_df, rows = outcome(name, tables)
    n_rows = assert_matches_sql(rows, expected_sql(JOBS[name]), folders[tables])
    assert n_rows > 0 or tables == "empty"
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_returns_no_rows_for_empty_input(outcome, name, tables):
    _, rows = outcome(name, tables)
    assert rows.num_rows == 0
