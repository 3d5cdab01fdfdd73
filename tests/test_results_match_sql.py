"""Test that every query with a SQL equivalent matches DuckDB's rows, column names and column types."""

import pytest

from presslake.plans import (
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    lake,
    lake_sql,
    samples,
    samples_sql,
)
from tests.helpers import assert_matches_sql

MODULES = {
    lake: lake_sql,
    dashboard: dashboard_sql,
    exploration: exploration_sql,
    evaluation: evaluation_sql,
    samples: samples_sql,
    features: features_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES.items()
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
