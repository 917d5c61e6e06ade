"""Tests that every job with reference SQL matches its result and has a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortforge.jobs import JOBS
from cohortforge.plain_sql import list_statement_files
from tests.support import assert_matches_sql, assert_scalable, recorded_plans

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_files()]


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Run the selected jobs and return their futures by name, plus the physical plans of their writes and results.

    The jobs run concurrently because each uses barely one core.
    """

    def run_job(name):
        result_df = JOBS[name](spark, folder)
        result_df.collect()
        return result_df

    selected_jobs = {
        test.callspec.params.get("name")
        for test in request.session.items
        if "runs" in test.fixturenames
    }
    with recorded_plans(spark) as plans, ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in JOBS_WITH_REFERENCE_SQL
            if selected_jobs & {name, None}
        }, plans


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_result_matches_reference_sql(runs, folder, name):
    futures, _ = runs
    assert_matches_sql(futures[name].result(), folder, name)


def test_plans_are_scalable(runs):
    _, plans = runs
    assert_scalable(plans)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT a.id FROM range(2) a JOIN range(2) b ON a.id < b.id",
        "SELECT row_number() OVER (ORDER BY -id) AS place FROM range(9)",
    ],
)
def test_plan_check_detects_unscalable_table_writes(spark, warehouse, sql):
    with recorded_plans(spark) as plans:
        warehouse.replace("staging.t", spark.sql(sql)).collect()
    with pytest.raises(AssertionError):
        assert_scalable(plans)
