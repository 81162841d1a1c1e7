import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gridposition.llm.tables import read_documents, read_table
from gridposition.storage.scratch import checkpoint_to_parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows

# Fake credential used only for testing.
SECRET = "password=madeup99"


def write_corpus(spark, small_dir, output_dir, docs_df):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    read_table(spark, small_dir, "benchmark").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Return the input and each stage's output for the sample documents plus injected cases."""
    english_texts = [
        row["text"] for row in read_table_rows(small_dir) if row["lang"] == "en"
    ]
    words = " ".join(english_texts).split()[::-1]
    clean_text, secret_prefix, null_id_text = (
        " ".join(words[i * 3000 :][:3000]) for i in range(3)
    )
    injected_rows = [
        (1000, clean_text),
        (1000, clean_text),
        (1001, clean_text + " the"),
        (1002, "404 - 500"),
        (1003, read_table_rows(small_dir, "benchmark")[0]["text"]),
        (1004, f"{secret_prefix} {SECRET}"),
        (None, null_id_text),
        *enumerate(EDGE_CASE_TEXTS, start=2000),
    ]
    docs_df = read_documents(spark, small_dir)
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], docs_df.schema
    )
    conflicting_columns = (
        "score",
        "fingerprint",
        "contaminated",
        "secrets",
        "decoded",
        "aside",
    )
    docs_df = docs_df.union(injected_df).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    results = {"input": docs_df.collect()}
    for name, transform in corpus_pipeline.STAGES:
        docs_df = checkpoint_to_parquet(transform(spark, docs_df, small_dir), name)
        results[name] = docs_df.collect()
    return results


def test_each_stage_filters_or_redacts_expected_documents(stages):
    injected_ids = {
        name: sorted(row.doc_id for row in rows if row.doc_id in range(1000, 2000))
        for name, rows in stages.items()
    }
    assert injected_ids["language_id"] == [1000, 1000, 1001, 1003, 1004]
    assert injected_ids["simhash_near_dedup"] == [1000, 1003, 1004]
    assert (
        injected_ids["benchmark_decontamination"]
        == injected_ids["bpe_encoding"]
        == [1000, 1004]
    )
    (redacted_row,) = (row for row in stages["bpe_encoding"] if row.doc_id == 1004)
    assert redacted_row.text.endswith(" password=[REDACTED]")
    assert redacted_row.n_chars == len(redacted_row.text)


def test_clean_documents_and_extra_columns_pass_through(stages):
    *earlier_stages, encoded_rows = stages.values()
    assert all(
        rows[0].__fields__ == stages["input"][0].__fields__ for rows in earlier_stages
    )
    assert set(stages["benchmark_decontamination"]) <= set(stages["input"])
    assert sum(row.doc_id in range(1000) for row in stages["language_id"]) >= 196
    assert any(row.doc_id is None for row in encoded_rows)
    assert all(row[5:11] == ("mine",) * 6 for row in encoded_rows)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_empty_corpus(spark, small_dir, tmp_path):
    corpus_dir = write_corpus(
        spark, small_dir, tmp_path, read_documents(spark, small_dir).limit(0)
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.isEmpty()
    assert result_df.columns[-3:] == ["token_ids", "round_trip", "n_tokens"]
