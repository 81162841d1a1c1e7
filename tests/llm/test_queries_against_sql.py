import duckdb
import pytest

from gridposition.llm import queries
from tests.llm.corpus import collect_by_id


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.url_verdicts])
def test_query_matches_duckdb_on_sample_tables(spark, medium_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.duckdb_sql(query.__name__))
    result_df = query(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert collect_by_id(result_df) == {row[0]: row[1:] for row in expected.fetchall()}
