import duckdb
import pytest

from ebbwatch.llm import queries, queries_sql
from ebbwatch.sources.tables import table_path


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(table_path(medium_dir, name)).create_view(name)
        expected = connection.sql(statement)
        actual = query(spark, medium_dir)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())
