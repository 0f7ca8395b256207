"""Tests that each job with a reference SQL query returns the same rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from censario.catalogue import JOBS, get_reference_sql
from tests.comparing import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since one small job leaves most cores idle."""

    def run_job(job_name: str, dataset: str):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures: dict[tuple[str, str], Future] = {}
    for item in request.session.items:
        if item.module is request.module:
            case = item.callspec.params["name"], item.callspec.params["inputs"]
            futures[case] = pool.submit(run_job, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("inputs", ["sample", "awkward", "empty"])
def test_result_matches_sql(results, folders, name, inputs):
    expected = run_sql(get_reference_sql(JOBS[name]), folders[inputs])
    assert expected.num_rows or inputs == "empty"
    assert_same_rows(results[name, inputs].result(), expected)
