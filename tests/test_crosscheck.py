"""Check that every job expressible in SQL returns the same result as its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from playtrail.crosscheck import load_statements
from playtrail.jobs import discover_dataset_jobs
from tests.support import assert_same_table, physical_plan, query_dataset

JOBS = discover_dataset_jobs()
SQL = load_statements()

# These jobs also return a hashed `session_id`, which their reference queries omit.
WITHOUT_IDS = {
    "build_sessions_table": "backfilled_sessions",
    "enrich_sessions": "sessions_with_genres",
    "upsert_sessions": "corrected_sessions",
}


def result_and_plan(spark, job, data_dir):
    result_df = JOBS[job](spark, data_dir)
    return result_df.toArrow(), physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Return futures for the selected jobs, run concurrently as each is mostly idle on small data."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (case["job"], case["dataset"]): pool.submit(
                result_and_plan,
                spark,
                case["job"],
                request.getfixturevalue(case["dataset"]),
            )
            for case in cases
        }


@pytest.mark.parametrize("dataset", ["small_dataset", "awkward_dataset"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if name in SQL or name in WITHOUT_IDS]
)
def test_job_matches_reference_sql(request, outcomes, job, dataset):
    actual, plan = outcomes[job, dataset].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    if job in WITHOUT_IDS:
        assert len(actual["session_id"].drop_null().unique()) == actual.num_rows
        actual = actual.drop_columns("session_id")
    sql = SQL[WITHOUT_IDS.get(job, job)]
    assert_same_table(actual, query_dataset(request.getfixturevalue(dataset), sql))
