"""Check that each query preserves the row count, even with edge-case rows and column conflicts."""

import pytest
from pyspark.sql.functions import col, lit, when

from gridposition.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

QUERIES = [
    queries.repeated_passages,
    queries.bpe_round_trip,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.stored_token_ids,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.secret_findings,
]
TEXTS = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
ROWS = [
    *enumerate(TEXTS),
    (4, TEXTS[4]),
    (4, "another text"),
    (None, None),
    (None, "no id"),
]
CONFLICTING_COLUMN_NAMES = [
    "count",
    "start",
    "held_out",
    "score",
    "fingerprint",
    "Host",
    "rule",
    "token_ids",
]


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    df = spark.createDataFrame(request.param, "id long, text string").coalesce(2)
    lang = when(col("id") % 3 == 0, "aa").when(col("id") % 3 == 1, "bb")
    df = df.withColumns(
        {"lang": lang, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit([None, "mine"]))}
    )
    for table_name, column_mapping in [
        ("documents", {"id": "doc_id"}),
        ("benchmark", {"id": "item_id"}),
        ("pages", {"id": "page_id", "text": "url"}),
    ]:
        df.withColumnsRenamed(column_mapping).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir), len(request.param)


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count(spark, tables, query):
    data_dir, expected_count = tables
    assert len(query(spark, data_dir).collect()) == expected_count
