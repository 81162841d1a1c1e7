"""Preprocessing pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. Every stage except the last preserves the columns of ``docs``,
whatever their names, and empty input produces empty output. ``run`` checkpoints each stage's
output as Parquet in the session's shared directory before the next stage reads it, so losing an
executor only requires rerunning that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from gridposition.llm import bpe, decontamination, language_id, secret_scan, simhash
from gridposition.llm.tables import read_documents, read_table
from gridposition.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks
from gridposition.storage.scratch import checkpoint_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the languages learned from ``lang``.

    Documents whose text is null or contains no letters are dropped. A null ``lang`` alone does not
    exclude a document, and ``lang`` is not modified. If there is no usable training data for any
    language, all documents are dropped.
    """
    model = language_id.fit_language_model(docs.where(~language_id.is_held_out()))
    return language_id.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per SimHash group.

    Exact duplicates of that row are also removed. Null and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    All other rows are returned unchanged, including those with null or empty text.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets from each text and recompute ``n_chars``.

    No rows are dropped. Rows with null text keep their original ``n_chars``.
    """
    length = coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    No rows are dropped, and null text produces no tokens. Existing columns with these names are
    overwritten.
    """
    tokenizer = bpe.ByteLevelBpe(spark, read_ranks(MULTILINGUAL_RANKS))
    # Hold the decoded bytes in round_trip, since a temporary column could overwrite an input column.
    decoded = tokenizer.round_trip(docs, into="round_trip")
    matches_text = col("round_trip") == coalesce("text", lit("")).cast("binary")
    return decoded.withColumns(
        {"round_trip": matches_text, "n_tokens": size("token_ids").cast("long")}
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs
