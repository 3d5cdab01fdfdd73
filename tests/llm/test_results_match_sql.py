"""Test that corpus queries with a SQL equivalent match DuckDB's rows, column names and column types."""

import duckdb
import pytest

from presslake.llm import queries, queries_sql
from tests.helpers import SPARK_TYPES, assert_same_rows

# Inject nulls, duplicates, truncated benchmark items and non-finite values into the input tables.
DIRTY_COLUMN_EXPRS = {
    "documents": "if(doc_id % 9 = 0, NULL, text) AS text",
    "benchmark": "if(item_id % 5 = 0, left(text, item_id), text) AS text",
    "embeddings": "CASE vec_id % 7 WHEN 1 THEN NULL WHEN 2 THEN [1, 'nan'::FLOAT] ELSE embedding END AS embedding",
    "pages": "CASE page_id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'é' ELSE html END AS html",
}


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.nearest_vectors, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query):
    with duckdb.connect() as connection:
        for name, column_expr in DIRTY_COLUMN_EXPRS.items():
            table = connection.sql(
                f"SELECT * REPLACE ({column_expr}) FROM '{small_dir}/{name}.parquet'"
            )
            table.create_view(name).write_parquet(f"{tmp_path}/{name}.parquet")
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, str(tmp_path))
        assert result_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(result_df, expected.fetchall())
