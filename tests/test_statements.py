"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from runtally.jobs import JOBS
from runtally.plans.audit.inventory import warehouse_sizes
from runtally.statements import get_job_sql
from tests.support import assert_matches_reference_sql

JOBS_WITH_SQL = [job for job in JOBS.values() if get_job_sql(job)]
PLATFORM_TABLE_JOBS = [job for job in JOBS_WITH_SQL if job is not warehouse_sizes]


def _name(job):
    return job.__name__


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=_name)
def test_matches_sql_on_sample_data(spark, data_dir, job):
    source = str(data_dir / "sf0.001")
    assert_matches_reference_sql(job(spark, source), job, source)


@pytest.mark.parametrize("job", PLATFORM_TABLE_JOBS, ids=_name)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_source, as_if_large, job
):
    result = job(spark, awkward_source)
    assert_matches_reference_sql(result, job, awkward_source)


@pytest.mark.parametrize("job", PLATFORM_TABLE_JOBS, ids=_name)
def test_matches_sql_on_empty_tables(spark, empty_source, job):
    assert_matches_reference_sql(job(spark, empty_source), job, empty_source)
