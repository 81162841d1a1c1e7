"""Predefined corpus queries, each running one operator with default settings on a full table.

The queries summarize operator output as counts and digests, which are cheap to store and compare
across runs. Call the operators directly to get the texts, spans and files.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from gridposition.llm import (
    bpe,
    chat,
    decontamination,
    language_id,
    secret_scan,
    simhash,
    spotsigs,
    substring_dedup,
    token_store,
    url_filter,
)
from gridposition.llm.tables import read_documents, read_table
from gridposition.llm.url_filter import ALLOW, BLOCK, Rule
from gridposition.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    read_ranks,
    read_vocabulary,
)
from gridposition.operators.groups import ensure_parallelism
from gridposition.storage.scratch import new_scratch_path

STORE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def duckdb_sql(name: str) -> str:
    """Load the naive DuckDB reference implementation used to validate the query ``name``."""
    return (files("gridposition.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read texts repartitioned for expensive work, since a single file yields too few tasks."""
    return ensure_parallelism(_read_texts(spark, data_dir), "doc_id")


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")


def _list_digest(items: Column | str) -> Column:
    return sha2(array_join(items, ","), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier ones, and hash the remaining text."""
    return substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    tokenizer = bpe.ByteLevelBpe(spark, read_ranks(MULTILINGUAL_RANKS))
    return tokenizer.round_trip(_read_repartitioned_texts(spark, data_dir)).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize matched items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", language_id.is_held_out()
    )
    model = language_id.fit_language_model(docs.where(~col("held_out")))
    texts_df = ensure_parallelism(docs.select("doc_id", "held_out", "text"), "doc_id")
    return language_id.identify_languages(texts_df, model).drop("text")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    definition = read_vocabulary(STORE_TOKENIZER)
    tokenizer = token_store.DocumentTokenizer(spark, definition, END_OF_DOCUMENT)
    path = new_scratch_path(spark, "token-store")
    store = token_store.write_token_store(_read_texts(spark, data_dir), tokenizer, path)
    return store.read(packed=True).select(
        "doc_id",
        "start",
        floor(length("token_ids") / 4).alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules_df = url_filter.create_rules_df(spark, URL_RULES)
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules_df
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's plaintext secrets by kind, and list plaintext and encoded spans.

    Spans cover the whole regex match, so an assignment's span starts at its keyword.
    """

    def format_findings(column_name: str) -> Column:
        return transform(
            column_name, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )

    def count_findings(kind: str) -> Column:
        return _array_size(F.filter("plain", lambda x: x["kind"] == kind)).alias(
            f"n_{kind}"
        )

    plaintext_findings = F.filter("secrets", lambda x: size(x["encodings"]) == 0)
    detectors = [
        detector._replace(whole_match=True) for detector in secret_scan.DETECTORS
    ]
    scanned_df = secret_scan.scan_secrets(
        _read_repartitioned_texts(spark, data_dir), detectors
    )
    return scanned_df.withColumn("plain", plaintext_findings).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in secret_scan.DETECTORS),
        _list_digest(format_findings("plain")).alias("base_sha256"),
        array_join(format_findings("secrets"), ",").alias("spans"),
    )


def compute_revision_similarity(revisions: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited`` version and to ``next_text``."""
    signatures_df = spotsigs.add_signatures(
        revisions.select("doc_id", "text", "edited", "next_text"),
        {
            "text": "signatures",
            "edited": "edited_signatures",
            "next_text": "next_signatures",
        },
    )
    return signatures_df.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        spotsigs.signatures_to_hex("signatures").alias("fingerprint"),
        spotsigs.signatures_to_hex("edited_signatures").alias("edited_fingerprint"),
        spotsigs.multiset_jaccard("signatures", "edited_signatures").alias(
            "near_edited"
        ),
        spotsigs.multiset_jaccard("signatures", "next_signatures").alias("near_next"),
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the parsed turns and the text in the loss spans.

    SHA-256 cannot be combined from partial results, so unlike formatting, this summary needs each
    conversation's text in a single row. A null role is treated as an empty string.
    """
    # Formatting can reuse this partitioning, which avoids a second shuffle of all the text.
    turns_df = conversations.repartition("conv_id").withColumn(
        "parts", chat.to_text_parts(col("text"))
    )
    formatted = col("formatted")
    segments_df = chat.format_conversations(turns_df).withColumn(
        "turns", chat.parse_turns(formatted)
    )
    lines = transform(
        "turns",
        lambda turn: concat_ws("", turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_segment = struct(
        "segment",
        "overflow",
        array_join(lines, "").alias("lines"),
        chat.extract_span_text(formatted, col("loss_spans")).alias("trained"),
    )
    aggregated_df = segments_df.groupBy("conv_id").agg(
        F.sum(_array_size("turns")).alias("n_turns"),
        sort_array(collect_list(parsed_segment)).alias("segments"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    loss_text = array_join("segments.trained", "")
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
