import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, udf, when

from gridposition.llm import gru, queries
from gridposition.llm.language_id import (
    TrainingConfig,
    add_language_spans,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gridposition.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
    make_documents_df_with_ids,
)

FAST_TRAINING = TrainingConfig(steps=60)


def forwards(seed, words=30):
    """Generate text in a synthetic language that differs from `backwards` only in letter order."""
    return " ".join(
        "".join(sorted(word)) for word in generate_text(seed, words, ["bd"]).split()
    )


def backwards(seed, words=30):
    return forwards(seed, words)[::-1]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, *((forwards(n), "fw"), (backwards(n), "bw"))[n % 2]) for n in range(200)
    ]
    rows += [
        (200, None, "xx"),
        (201, "123", "yy"),
        (202, "unlabelled", None),
        (None, "bd", "fw"),
    ]
    return fit_language_model(make_labelled_df(spark, rows), TrainingConfig(steps=120))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.BidirectionalGru(
        *(w.astype(float) for w in gru.BidirectionalGru.random(3, 3, rng))
    )
    windows = rng.integers(4, size=(5, 7))
    labels = rng.integers(3, size=5)
    windows[0, 4:] = gru.PADDING
    _, gradients = network.gradient(windows, labels)
    for weights, gradient in zip(network, gradients, strict=True):
        perturbation = rng.normal(size=weights.shape) * 1e-6
        weights += perturbation
        loss_plus, _ = network.gradient(windows, labels)
        weights -= 2 * perturbation
        loss_minus, _ = network.gradient(windows, labels)
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_model_learns_byte_order(model):
    texts = [
        make_text(seed)
        for seed in range(1000, 1020)
        for make_text in (forwards, backwards)
    ]
    assert model.languages == ["bw", "fw"]
    assert model.predict(pa.array(texts))[0] == ["fw", "bw"] * 20


def test_prediction_uses_full_text_and_spans_cover_every_position(spark, model):
    prefix = forwards(1, 2000)
    docs_df = make_documents_df(spark, [f"{prefix} {backwards(2, 20_000)}", "", None])
    mixed_row, *empty_rows = add_language_spans(
        identify_languages(docs_df, model), model
    ).collect()
    assert mixed_row.lang_pred == "bw"
    labels = [
        span.lang for span in mixed_row.lang_spans for _ in range(span.start, span.end)
    ]
    assert len(labels) == len(mixed_row.text)
    assert labels[: len(prefix)].count("fw") > 0.9 * len(prefix)
    assert [row.lang_spans for row in empty_rows] == [[], []]


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "🙂 ²"]).selectExpr(
        "*", "'old' AS score"
    )
    for row in identify_languages(docs_df, model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages
            assert 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (1, forwards(1)),
        (1, forwards(1)),
        (None, backwards(2)),
        (3, "404"),
        (4, None),
    ]
    docs_df = make_documents_df_with_ids(spark, rows).selectExpr(
        "-1 AS score", "*", "'mine' AS lang_pred"
    )
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[:3]
    assert filter_by_language(docs_df, model, ["fw"]).collect() == docs_df.collect()[:2]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows), FAST_TRAINING)
    assert (
        identify_languages(make_documents_df(spark, ["text"]), model).first()[2:]
        == expected
    )


def test_sampled_training_is_independent_of_row_order(spark, small_dir):
    docs_df = read_documents(spark, small_dir)
    config = TrainingConfig(sample_docs=40, steps=3)
    baseline_model = fit_language_model(docs_df, config)
    reordered_model = fit_language_model(
        docs_df.repartition(5).sortWithinPartitions(desc("text")), config
    )
    assert all(map(np.array_equal, baseline_model.network, reordered_model.network))


def test_accuracy_on_held_out_documents_with_masked_labels(spark, medium_dir, tmp_path):
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir)}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs_df = read_documents(spark, medium_dir).withColumn("lang", masked_lang)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.lang_pred for row in rows} <= {*true_labels.values(), "und"}
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_fitting_evaluates_each_text_at_most_once(spark):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_evaluations(text):
        evaluation_count.add(1)
        return text

    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'aa', 'bb') AS lang"
    )
    docs_df = labels_df.withColumn(
        "text", count_evaluations.asNondeterministic()("lang")
    )
    model = fit_language_model(docs_df, TrainingConfig(sample_docs=40, steps=1))
    assert model.languages == ["aa", "bb"]
    assert evaluation_count.value <= 400
