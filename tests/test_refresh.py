"""The stored warehouse holds what one build gives, however the records are split and resent."""

from __future__ import annotations

import os

import pytest

from conftest import same_rows
from starlens import jobs
from starlens.plans.star import StarBuilder


def rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_the_split_does_not_matter(spark, sf0001):
    one, four = (jobs.refresh_warehouse(spark, sf0001, batches=n) for n in (1, 4))
    assert same_rows(rows(one, one.columns), rows(four, one.columns)) is None
