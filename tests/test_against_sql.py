"""Check that every job with a reference SQL query matches its result exactly, including types."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from permitloom.cli import discover_jobs
from tests.helpers import assert_same_rows, run_sql


def iter_jobs_with_sql():
    for name, job in discover_jobs().items():
        sql_module = f"{job.__module__}_sql"
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            yield pytest.param(job, sql, id=name)


parametrize_jobs = pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))


@parametrize_jobs
def test_matches_sql_on_realistic_tables(spark, supplied_dir, job, sql):
    expected = run_sql(supplied_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, supplied_dir), expected)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, job, sql
):
    expected = run_sql(awkward_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward_dir), expected)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_rows(job(spark, empty_dir), run_sql(empty_dir, sql))
