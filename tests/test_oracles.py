"""Every query that has reference SQL beside its plan returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from feedsmith import jobs
from feedsmith.plans.oracles import oracle_queries

from result_rows import assert_same_rows, duck, duck_rows, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, tables_small, name):
    df = getattr(jobs, name)(spark, tables_small)
    expected = duck_rows(duck(tables_small), ORACLES[name], df.columns)
    assert_same_rows(spark_rows(df), expected, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql_on_odd_rows(spark, tables_odd, name):
    """The same comparison over the copy with NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, tables_odd)
    expected = duck_rows(duck(tables_odd), ORACLES[name], df.columns)
    assert_same_rows(spark_rows(df), expected, name)
