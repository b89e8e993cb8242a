"""Check that corpus queries expressible in SQL exactly match their reference SQL definitions."""

import duckdb
import pytest

from fleetvitals.llm import queries
from fleetvitals.sources.tables import table_path
from fleetvitals.sql_definitions import definition
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    ("query", "further_columns"),
    [
        (queries.exact_copies, []),
        (queries.archived_pages, []),
        (queries.benchmark_overlap, ["n_near_items"]),
        (queries.infilling_examples, []),
    ],
)
def test_query_matches_sql_definition(spark, sample_corpus, query, further_columns):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(table_path(sample_corpus, table)).create_view(table)
        expected = connection.sql(definition(query.__name__))
        result_df = query(spark, sample_corpus)
        assert result_df.columns == expected.columns + further_columns
        assert_rows(result_df.drop(*further_columns), expected.fetchall())
