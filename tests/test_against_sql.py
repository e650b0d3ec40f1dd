"""Check that every job with a reference SQL statement matches that statement's results on DuckDB."""

from pathlib import Path

import pytest

import tillmark
from tests.helpers import assert_same_results, run_sql
from tillmark.jobs import all_jobs
from tillmark.statements import render_statement, statements_in

JOBS_WITH_SQL = sorted(
    all_jobs().keys() & statements_in(Path(tillmark.__file__).parent).keys()
)


def assert_job_matches_sql(spark, job_name, source_dir):
    expected = run_sql(render_statement(job_name), source_dir)
    assert_same_results(all_jobs()[job_name](spark, source_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample, name):
    assert assert_job_matches_sql(spark, name, sample) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_table_plans(
    spark, awkward, as_if_large, name
):
    assert assert_job_matches_sql(spark, name, awkward) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_job_matches_sql(spark, name, empty)
