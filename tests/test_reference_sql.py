"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from churnscope.operators.reference_sql import reference_sql
from churnscope.plans import analytics_jobs, marts_jobs, model_jobs, retention_jobs
from tests.compare import assert_same_rows, duckdb_rows

MODULES = [marts_jobs, analytics_jobs, model_jobs, retention_jobs]


def job_for(name: str):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    cols, rows = duckdb_rows(sf001, reference_sql()[name])
    assert_same_rows(job_for(name)(spark, sf001), cols, rows)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    cols, rows = duckdb_rows(odd, reference_sql()[name])
    assert_same_rows(job_for(name)(spark, odd), cols, rows)
