"""Every job that has reference SQL returns the same rows as DuckDB, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from keelson import catalog
from keelson.sql_reference import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference(spark, sf001, name, sql):
    job = getattr(catalog, name)
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_on_odd_rows(spark, name, sql):
    odd = f"{data_root()}/odd"
    job = getattr(catalog, name)
    assert_same(job(spark, odd), odd, sql)
