"""Check that every exact query matches its reference SQL in column names, types and rows."""

import re

import pytest

from funnelmill.plans.catalog import QUERIES
from tests.support import (
    assert_matches_sql,
    database,
    get_physical_plan,
    get_reference_sql,
)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, database(data_dir), get_reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
