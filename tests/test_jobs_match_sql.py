"""Run every registered job on typical, edge-case and empty tables, and compare it with its SQL spec if it has one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sql_specs import has_spec
from tests.compare import assert_matches_spec

JOBS = discover_jobs()
# Maps each snapshot fixture to the Spark session fixture it runs with.
SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "odd_dir": "spark_at_scale",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future for each selected test case. Cases run concurrently because small jobs mostly wait."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    pool = ThreadPoolExecutor(6)

    def submit(job: str, snapshot: str):
        spark = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[snapshot])
        data_dir = request.getfixturevalue(snapshot)
        return pool.submit(lambda: JOBS[job](spark, data_dir).toArrow())

    yield {(case["job"], case["snapshot"]): submit(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SESSION_FIXTURE_BY_DATASET)
@pytest.mark.parametrize("job", JOBS)
def test_job(request, results, job, snapshot):
    result = results[job, snapshot].result()
    if has_spec(job):
        assert_matches_spec(result, job, request.getfixturevalue(snapshot))
    if snapshot != "empty_dir":
        assert result.num_rows > 0, "a comparison of no rows proves nothing"


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
