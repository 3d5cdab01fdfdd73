"""Helpers for running DuckDB queries on the input tables and comparing results."""

import datetime
import math

import duckdb
import numpy as np

from presslake.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp",
    "VARCHAR": "string",
}


def run_sql(data_dir, query):
    """Run a DuckDB query and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC."""
    return [tuple(map(_to_naive_utc, row)) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(left, right), f"{left!r:.600} differs from {right!r:.600}"


def assert_matches_sql(df, data_dir, query):
    expected_dtypes, expected_rows = run_sql(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def exact_auc(labels, scores):
    """Compute ROC AUC as the fraction of (real, fake) pairs where the real row scores higher. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    fake_scores = np.sort(scores[labels == 0])
    real_scores = scores[labels == 1]
    doubled_ranks = np.searchsorted(fake_scores, real_scores, "left") + np.searchsorted(
        fake_scores, real_scores, "right"
    )
    return doubled_ranks.sum() / 2 / len(fake_scores) / len(real_scores)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_naive_utc(value):
    return (
        value.astimezone(datetime.UTC).replace(tzinfo=None)
        if isinstance(value, datetime.datetime)
        else value
    )


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
