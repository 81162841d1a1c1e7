import os
import struct
import zlib

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from gridposition.llm import queries, token_store
from gridposition.llm.batches import offsets_of
from gridposition.llm.token_store import (
    MAGIC,
    DocumentTokenizer,
    TokenStore,
    write_token_store,
)
from gridposition.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
    make_documents_df_with_ids,
)


def expected_rows(rows, vocabulary_name=queries.STORE_TOKENIZER, end_id=2):
    """Yield (doc_id, start, ids) for pre-sorted rows, encoding each text without chunking."""
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary_name))
    reference_tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in rows:
        ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, start, ids
        start += len(ids)


def read_stored_rows(store, doc_ids=None):
    return [tuple(row) for row in store.read(doc_ids).orderBy("start").collect()]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer(spark, read_vocabulary(queries.STORE_TOKENIZER), 2)


@pytest.fixture
def path(tmp_path):
    return tmp_path / "store"


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tokenizer, path):
    rows = [
        (None, "no id"),
        (-5, generate_text(0, 40_000)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [(90, "twice")] * 2 + [((1 << 62) + n, "far") for n in range(3)]
    docs = make_documents_df_with_ids(spark, rows[::-1]).selectExpr(
        "*", "1 AS shard", "2 AS frame", "3 AS n_tokens"
    )
    store = write_token_store(docs, tokenizer, str(path), shards=5)
    assert read_stored_rows(store) == list(expected_rows(rows))
    assert len(list(path.glob("shard-*.bin"))) == 5


def test_supports_other_tokenizers_and_32_bit_token_ids(spark, path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    uint32_tokenizer = DocumentTokenizer(
        spark, read_vocabulary("word_bpe_49k.json"), 70_000
    )
    store = write_token_store(
        make_documents_df_with_ids(spark, rows), uint32_tokenizer, str(path), shards=2
    )
    assert store.manifest.id_type == "<u4"
    assert read_stored_rows(store) == list(
        expected_rows(rows, "word_bpe_49k.json", 70_000)
    )


def test_short_documents_compress_better_with_dictionary_and_allow_random_access(
    spark, tokenizer, path
):
    rows = [(n, f"{generate_text(n % 40, 25)} {n}") for n in range(1500)]
    store = write_token_store(
        make_documents_df_with_ids(spark, rows), tokenizer, str(path), shards=3
    )
    expected = list(expected_rows(rows))
    doc_ids_df = spark.createDataFrame(
        [(3,), (4,), (1499,), (4,), (-1,)], "doc_id long"
    )
    assert read_stored_rows(store, doc_ids_df) == [
        expected[3],
        expected[4],
        expected[1499],
    ]

    entry = store.index.where("doc_id = 700").first()
    frame = (path / f"shard-{entry.shard:06d}.bin").read_bytes()[entry.offset :][
        : entry["size"]
    ]
    dictionary = zstandard.ZstdCompressionDict((path / "dictionary.zstd").read_bytes())
    serialised = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert list(struct.unpack(f"<{entry.n_tokens}H", serialised)) == expected[700][2]
    assert len(frame) < len(zstandard.compress(serialised)) / 2


def test_worker_crash_during_write_does_not_corrupt_shards(
    spark, tokenizer, path, monkeypatch
):
    def crash_on_first_attempt(lengths):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return offsets_of(lengths)

    rows = [(n, generate_text(n, 30)) for n in range(20)]
    with monkeypatch.context() as patch:
        patch.setattr(token_store, "offsets_of", crash_on_first_attempt)
        store = write_token_store(
            make_documents_df_with_ids(spark, rows), tokenizer, str(path), shards=2
        )
    assert len(list(path.glob(".*.draft"))) == 2
    assert read_stored_rows(store) == list(expected_rows(rows))


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tokenizer, path
):
    assert (
        read_stored_rows(
            write_token_store(make_documents_df(spark, []), tokenizer, str(path))
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, ["a"]), tokenizer, str(path))


def test_rejects_incomplete_store_and_dictionary_mismatch(spark, tokenizer, path):
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(path))
    store = write_token_store(make_documents_df(spark, ["a"]), tokenizer, str(path))
    # Deliberately corrupt the shard header, then the dictionary.
    shard = path / "shard-000000.bin"
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[len(MAGIC) + 32 :])
    with pytest.raises(
        PythonException, match="not written with this store's dictionary"
    ):
        store.read().collect()
    (path / "dictionary.zstd").write_bytes(b"another dictionary")
    (path / ".dictionary.zstd.crc").unlink()
    with pytest.raises(ValueError, match="not the one it was written with"):
        TokenStore(spark, str(path))


def test_stored_token_ids_query_matches_reference_tokenizer(spark, small_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in read_table_rows(small_dir))
    assert collect_by_id(queries.stored_token_ids(spark, small_dir)) == {
        doc_id: (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in expected_rows(rows)
    }
