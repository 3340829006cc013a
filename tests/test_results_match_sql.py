"""Tests that each job with a reference SQL query returns the same rows as that query."""

from contextlib import nullcontext
from threading import Lock

import pytest

from sensorloom.plans import steps
from sensorloom.plans.catalog import get_all_jobs, load_result_sql
from tests.awkward_fleet import write_table
from tests.support import assert_matches_sql, run_selected_checks, tiny_limits

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if load_result_sql(job)
}
END_TO_END_JOBS = [
    name for name, job in JOBS_WITH_SQL.items() if job.__module__ != steps.__name__
]

# These jobs overwrite the same catalog tables, so they must run serially.
CATALOG_JOBS = {
    "load_warehouse",
    "topics_to_warehouse",
    "inspect_standing_warehouse",
    "save_tables",
    "scan_table",
    "list_tables",
}


def compare_selected(request, spark, data_dir):
    catalog_lock = Lock()

    def assert_job_matches_sql(name):
        with catalog_lock if name in CATALOG_JOBS else nullcontext():
            assert_matches_sql(
                JOBS_WITH_SQL[name](spark, data_dir),
                load_result_sql(JOBS_WITH_SQL[name]),
                data_dir,
            )

    return run_selected_checks(request, assert_job_matches_sql)


@pytest.fixture(scope="module")
def fleet_outcomes(request, spark, data_dir):
    return compare_selected(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    with tiny_limits(spark):
        return compare_selected(request, spark, awkward_dir)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_matches_sql_on_fleet_data(fleet_outcomes, name):
    fleet_outcomes[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data_with_all_keys_hot(awkward_outcomes, name):
    awkward_outcomes[name].result()
