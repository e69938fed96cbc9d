"""Check that every job with an SQL definition returns exactly the same rows as that query.

Each job runs on the sample tables, then on synthetic edge-case tables with all small-table
optimizations disabled. Jobs run concurrently because a single job would leave most cores idle.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bouncebook.definitions import list_definition_names
from bouncebook.jobs import BATCH_JOBS
from bouncebook.report.stored import report_store
from tests.comparison import assert_same_rows, run_sql_definition, get_physical_plan

DEFINITION_BY_JOB = {
    **{name: name for name in BATCH_JOBS if name in list_definition_names()},
    "unstored_report": "report",
}
SORT_KEY_BY_JOB = {
    "transaction_listing": "sort_rank",
    "plan_listing": "sort_rank",
    "cure_curve_amount": "days_since_nsf",
    "cure_curve_frequency": "days_since_nsf",
    "plan_uptake_curve": "days_since_nsf",
}
FIXTURES_BY_DATASET = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("scattered_spark", "awkward_dir"),
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=FIXTURES_BY_DATASET)
def started(request):
    """Submit the selected jobs and yield the source directory and futures keyed by job name."""
    session, source_dir = map(
        request.getfixturevalue, FIXTURES_BY_DATASET[request.param]
    )
    report_store(session, source_dir)

    def run_job(name: str):
        result_df = BATCH_JOBS[name](session, source_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield source_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", DEFINITION_BY_JOB)
def test_job_matches_sql_definition(started, job):
    source_dir, futures = started
    actual, plan = futures[job].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql_definition(source_dir, DEFINITION_BY_JOB[job]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if job in SORT_KEY_BY_JOB:
        sort_keys = actual[SORT_KEY_BY_JOB[job]].to_pylist()
        assert sort_keys == sorted(sort_keys)
