"""Every job that has reference SQL returns the same rows as DuckDB does for that SQL."""

from __future__ import annotations

import pytest

from conftest import duck_rows, same_rows
from starlens import jobs
from starlens.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    want = duck_rows(sf001, ORACLES[name])
    msg = same_rows(got, want)
    assert msg is None, f"{name}: {msg}"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    want = duck_rows(odd_dir, ORACLES[name])
    msg = same_rows(got, want)
    assert msg is None, f"{name}: {msg}"
