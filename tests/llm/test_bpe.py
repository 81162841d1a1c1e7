import random
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridposition.llm import queries
from gridposition.llm.bpe import ByteLevelBpe, TreeEncoder
from gridposition.llm.chunk_cache import SPLIT_PATTERN, ChunkCache
from gridposition.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    sha256,
    read_table_rows,
    make_documents_df_with_ids,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "astre lvdmA19'.,-=\n\t\r\x0b\x1c\x00\x85\xa0é×ß \u3000²日🙂", max_size=40
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def small_cache(ranks):
    return ChunkCache(TreeEncoder(ranks).encode, max_bytes=3000)


@pytest.fixture(scope="module")
def tokenizer(spark, ranks):
    return ByteLevelBpe(spark, ranks)


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_chunked_encoding_matches_tiktoken_when_cache_overflows(
    small_cache, library, texts
):
    encoded = small_cache.encode_texts(pa.array(texts))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert small_cache.nbytes < 9000


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", min_size=6, max_size=60),
    st.integers(0, 60),
)
def test_joined_encodings_match_whole_word_encoding_for_any_ranks(
    tokens, word, split_index
):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder, data = TreeEncoder(ranks), word.encode()
    joined = encoder.join(
        encoder.reduce(data[:split_index]), encoder.reduce(data[split_index:])
    )
    assert [ranks[token] for token in joined] == reference.encode_ordinary(word)


@pytest.mark.parametrize("letters", ["etaoinsh", "a", "0", "=", ["ha"], ["abc"], "é"])
def test_very_long_word_matches_tiktoken(ranks, library, letters):
    word = " " + "".join(random.Random(0).choices(letters, k=60_001))
    assert TreeEncoder(ranks).encode(word) == library.encode_ordinary(word)


def test_unicode_character_classes_match_tiktoken():
    # With these ranks, "a", "1" and "!" merge with any following byte in the same regex match.
    single_bytes = [bytes([byte]) for byte in range(256)]
    vocabulary = [
        *single_bytes,
        *(prefix + byte for prefix in (b"a", b"1", b"!") for byte in single_bytes),
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoder = TreeEncoder(ranks)
    # Letters, numbers and whitespace occur only in the first four Unicode planes.
    characters = [chr(code) for code in range(4 << 16) if not 0xD800 <= code <= 0xDFFF]
    for block in batched(characters, 4096):
        texts = [prefix + prefix.join(block) for prefix in "a1!"]
        texts.append("a" + "a".join(filter(str.isalpha, block)))
        for text in texts:
            assert encoder.encode(text) == reference.encode_ordinary(
                text
            ), f"U+{ord(block[0]):04X}"


@pytest.mark.parametrize("blank", [" ", "\n", " \u3000"])
def test_long_whitespace_run_matches_tiktoken(ranks, library, blank):
    text = f"a{blank * 50_000}b"
    assert TreeEncoder(ranks).encode(text) == library.encode_ordinary(text)


def test_cache_handles_hash_collisions(small_cache, library):
    for text in ["-", "-\0", "-\0\0", "-"]:
        assert small_cache.encode_texts(pa.array([text])).tolist() == [
            library.encode(text)
        ]


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "a")]
    docs_df = make_documents_df_with_ids(spark, rows).selectExpr(
        "*", "'old' AS token_ids", "0 AS Decoded", "7 AS extra"
    )
    result_df = tokenizer.decode(tokenizer.encode(docs_df))
    assert result_df.columns == ["doc_id", "text", "extra", "token_ids", "decoded"]
    assert [tuple(row) for row in result_df.collect()] == [
        (doc_id, text, 7, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert "Exchange" not in get_executed_plan(result_df)


def test_unknown_ids_decode_to_null(spark, ranks, tokenizer):
    token_id_arrays = [None, [], [ranks[b"a"], ranks[b"\xc3"]], [10**6], [-1], [None]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in token_id_arrays], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in tokenizer.decode(tokens_df).collect()]
    assert decoded == [b"", b"", b"a\xc3", None, None, None]


def test_empty_input(spark, tokenizer):
    assert tokenizer.round_trip(make_documents_df(spark, [])).isEmpty()


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "tiny.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not byte-level"):
        read_ranks("tiny.tiktoken", str(tmp_path))


def test_query_matches_tiktoken_on_sample_documents(spark, medium_dir, library):
    expected = {}
    for row in read_table_rows(medium_dir):
        ids = library.encode_ordinary(row["text"])
        expected[row["doc_id"]] = (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(row["text"]),
        )
    assert collect_by_id(queries.bpe_round_trip(spark, medium_dir)) == expected
