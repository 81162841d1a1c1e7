import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gridposition.llm import queries
from gridposition.llm.batches import TextBatch
from gridposition.llm.excerpts import BlockCodec, Excerpts
from gridposition.llm.hashing import PrefixHashes
from gridposition.llm.substring_dedup import remove_repeated_passages
from gridposition.llm.suffix_sort import Suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    sha256,
    read_table_rows,
    make_documents_df_with_ids,
)


def brute_force_dedup(rows, window=50):
    """Yield the expected (doc_id, n_bytes, removed ranges, kept bytes) by indexing every window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_ranks = {}
    for doc_id, data in rows:
        rank = float("-inf") if doc_id is None else doc_id
        for start in range(len(data) - window + 1):
            substring = data[start : start + window]
            min_ranks[substring] = min(rank, min_ranks.get(substring, rank))
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if doc_id is not None and min_ranks[data[start : start + window]] < doc_id:
                mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window=50, **options):
    result = remove_repeated_passages(
        make_documents_df_with_ids(spark, rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))


def generate_overlapping_documents(count):
    """Generate documents from slices of a few passages, so duplicates have arbitrary boundaries."""
    rng = random.Random(7)
    passages = [generate_text(seed, 60) + " é🙂" for seed in range(6)]

    def random_fragment():
        passage = rng.choice(passages)
        return (
            passage[rng.randrange(150) :][: rng.randint(40, 200)]
            + str(rng.random())[2:9]
        )

    ids = rng.sample(range(-count, 5 * count), count)
    return [
        (doc_id, "".join(random_fragment() for _ in range(rng.randrange(5))))
        for doc_id in ids
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 20]), max_size=30
    ),
    st.integers(1, 70),
    st.sampled_from([1, 3, 0x9E3779B97F4A7C15]),
)
@example([b"a" * 22, b"b", b"a" * 20, b"\0"], 40, 1)
def test_suffix_sort_matches_byte_order_despite_hash_collisions(parts, depth, base):
    data = b"".join(parts)
    starts = np.arange(len(data))
    depths = np.minimum(depth, len(data) - starts)
    order, equals_previous = Suffixes(np.frombuffer(data, np.uint8), base).sort(
        starts, depths
    )
    suffixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts)
    assert suffixes == sorted(suffixes)
    assert list(equals_previous) == [
        i > 0 and suffix == suffixes[i - 1] for i, suffix in enumerate(suffixes)
    ]


def test_hash_collision_is_not_treated_as_duplicate():
    # A Thue-Morse word and its complement collide modulo 2 ** 64 under this base.
    word = bytes(97 + n.bit_count() % 2 for n in range(16))
    complement = word.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(b"x" * 16 + complement + b"x" * 16 + word, np.uint8)
    starts = np.array([0, 32])
    depths = np.array([32, 32])
    base = (1 << 16) + 1
    assert len(set(PrefixHashes(data, base).between(starts, starts + depths))) == 1
    assert not Suffixes(data, base).seen_earlier(starts, depths, np.array([0, 1])).any()


@pytest.mark.parametrize("at_once", [37, 1000, 10**6])
def test_excerpts_contain_each_window_once_and_equal_windows_share_a_bucket(at_once):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in generate_overlapping_documents(30)),
    ]
    codec = BlockCodec(generate_text(0, 60).encode())
    ranks = np.arange(len(texts))
    locations = []
    buckets = {}
    for excerpts in Excerpts.cut(
        TextBatch.of(pa.array(texts)), ranks, 0 * ranks, 50, at_once
    ):
        for group, *block in codec.pack(excerpts, 5):
            windows = codec.unpack(group, 5, [block]).windows(50)
            for start, _, rank, _, position, bucket in zip(*windows[1:], strict=True):
                content = windows.data[start : start + 50].tobytes()
                assert content == texts[rank].encode()[position : position + 50]
                assert buckets.setdefault(content, bucket) == bucket
                locations.append((rank, position))
    sizes = [len((text or "").encode()) for text in texts]
    assert sorted(locations) == [
        (i, offset) for i, size in enumerate(sizes) for offset in range(size - 49)
    ]


def test_keeps_passage_in_first_document_and_ignores_matches_under_50_bytes(spark):
    passage = generate_text(1, 40)[:50]
    texts = [
        f"{passage}|{passage}",
        f"<{passage}>",
        passage[:49],
        passage[:25],
        passage[25:],
    ]
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)).select(
            "doc_id", "text"
        )
    )
    assert result == {
        0: (texts[0],),
        1: ("<>",),
        2: (texts[2],),
        3: (texts[3],),
        4: (texts[4],),
    }


@pytest.mark.parametrize(
    "options", [{}, {"window": 16}, {"bucket_windows": 300, "fan_out": 7}], ids=str
)
def test_removes_overlapping_duplicates_across_configurations(
    spark, like_a_cluster, options
):
    assert_matches_brute_force(spark, generate_overlapping_documents(300), **options)


def test_anchor_skew_from_line_in_every_document_does_not_change_result(spark):
    line = generate_text(0, 25)
    rows = [
        (n, f"{generate_text(n, 7)} {line} {generate_text(n + 900, 7)}")
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    long_text = generate_text(3, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, long_text[999:]),
        (None, generate_text(4, 30)),
    ]
    rows += [(60, generate_text(5, 30))] * 2 + [
        (60, generate_text(4, 40)),
        ((1 << 63) - 1, generate_text(5, 50)),
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_empty_input_and_column_name_collisions(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
    docs = make_documents_df(spark, ["x" * 60] * 2).selectExpr(
        "*", "1 AS rank", "2 AS kept", "3 AS packed"
    )
    assert collect_by_id(remove_repeated_passages(docs).select("doc_id", "text"))[
        1
    ] == ("",)


def test_repeated_passages_query_matches_brute_force_and_reuses_exchange(
    spark, small_dir
):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small_dir)]
    result = queries.repeated_passages(spark, small_dir)
    assert collect_by_id(result) == {
        doc_id: (size, size - len(kept_bytes), len(runs), sha256(kept_bytes))
        for doc_id, size, runs, kept_bytes in brute_force_dedup(rows)
    }
    assert "ReusedExchange" in get_executed_plan(result)
