"""Test each job against its reference SQL on clean, dirty, skewed and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from visitlens.catalog import all_jobs, get_sql_definition

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_definition(job)]
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in (*JOBS_WITH_SQL, "report_book_run")
]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected tests concurrently, since a small job uses only one core."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, inputs): pool.submit(run_job, name, request.getfixturevalue(inputs))
        for name, inputs in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "inputs", ["sample_dir", "rough_dir", "crowded_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, inputs):
    result = results[name, inputs].result()
    assert_matches_sql(result, JOBS[name], request.getfixturevalue(inputs))
    assert len(result) > 0 or inputs != "sample_dir"


@pytest.mark.parametrize("inputs", ["rough_dir", "crowded_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_edge_case_inputs(results, name, inputs):
    row_count = len(results[name, inputs].result())
    assert row_count > 0 or inputs != "rough_dir"
    assert row_count == 0 or inputs != "empty_dir"
