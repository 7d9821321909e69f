"""Test every query that has a SQL equivalent against it, on data with missing values, duplicates and a hot key."""

from importlib import resources

import pytest

from churnmill.queries.index import QUERIES
from churnmill.queries.sql import load_statement
from tests.compare import assert_same_rows, run_sql

STATEMENTS = {
    **{
        name: name
        for name in QUERIES
        if resources.files("churnmill.queries.sql").joinpath(f"{name}.sql").is_file()
    },
    **dict.fromkeys(
        ["parquet_scan", "table_scan", "feature_table_write"], "feature_rows"
    ),
    **dict.fromkeys(
        ["table_register", "database_reset", "bronze_overwrite"], "bronze_rows"
    ),
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, rough_dir, name):
    result = QUERIES[name](spark, rough_dir)
    expected = run_sql(load_statement(STATEMENTS[name]), rough_dir)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
