"""Compare job output with reference SQL, on sample data and on edge-case data in a stress-test session."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ladlehouse.jobs.index import find_jobs
from ladlehouse.statements import statement_files
from tests.expected import MULTI_RUN_EXPECTATIONS
from tests.support import assert_same_rows, run_named_sql

JOBS = find_jobs()


@pytest.fixture(scope="module")
def inputs(spark, strained_spark, sample_folder, awkward_folder):
    return {
        "sample": (spark, sample_folder),
        "awkward": (strained_spark, awkward_folder),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected jobs concurrently ahead of their tests, since scheduling overhead dominates small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def run_job(job, data):
        return JOBS[job](*inputs[data]).collect()

    yield {
        (case["job"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", MULTI_RUN_EXPECTATIONS)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_incremental_runs_match_full_load(results, inputs, data, job):
    expected = MULTI_RUN_EXPECTATIONS[job](inputs[data][1])
    assert_same_rows(results[job, data].result(), expected)
    assert expected


@pytest.mark.parametrize("job", sorted(JOBS.keys() & statement_files().keys()))
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_output_matches_reference_sql(results, inputs, data, job):
    expected = run_named_sql(job, inputs[data][1])
    actual = results[job, data].result()
    assert_same_rows(actual, expected)
    assert expected or data == "sample"
    if job.startswith("load_"):
        assert sorted(row.id for row in actual) == list(range(1, len(actual) + 1))
