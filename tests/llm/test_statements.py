"""Test queries that have a SQL equivalent against DuckDB on the sample corpus."""

from __future__ import annotations

import duckdb
import pytest

from fundsieve.llm import queries, sql
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passage_digests, sql.REPEATED_PASSAGE_DIGESTS),
        (queries.texts_without_repeated_lines, sql.TEXTS_WITHOUT_REPEATED_LINES),
    ],
    ids=["passages", "lines"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = query(spark, str(data_dir))
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
