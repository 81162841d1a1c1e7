import random
import re
from itertools import combinations, count

import pytest
import xxhash

from gridposition.llm import queries
from gridposition.llm.simhash import (
    drop_near_duplicates,
    free_bits_per_table,
    find_hamming_edges,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    reference_connected_components,
    read_table_rows,
    make_documents_df_with_ids,
)

MASK_64_BITS = (1 << 64) - 1


def reference_simhash(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
    ] * bool(words)
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius=2):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) & MASK_64_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b", "a b c d", "x " * 70_000], ids=count()
)
def test_fingerprints_match_reference(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_table_masks_cover_all_bit_differences_at_every_level(radius):
    free_mask = MASK_64_BITS
    while free_mask.bit_count() > radius:
        table_masks = free_bits_per_table(free_mask, radius)
        bits = [1 << position for position in range(64) if free_mask >> position & 1]
        for diff_mask in map(sum, combinations(bits, radius)):
            assert any(
                diff_mask & table_mask == diff_mask for table_mask in table_masks
            )
        assert free_mask not in table_masks
        free_mask = max(table_masks, key=int.bit_count)


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 512), (2, 6), (3, 20)])
def test_splitting_oversized_buckets_preserves_components(
    spark, like_a_cluster, radius, bucket_size
):
    rng, values = random.Random(radius), set()
    for centre in (rng.getrandbits(64) for _ in range(3)):
        bit_positions = rng.sample(range(64), 22)
        values |= {
            centre ^ sum(1 << p for p in rng.sample(bit_positions, 4))
            for _ in range(150)
        }
    signed_values = {value - (1 << 63): value - (1 << 63) for value in values}
    nodes_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = find_hamming_edges(nodes_df, radius, bucket_size).collect()
    expected = reference_connected_components(
        signed_values, find_pairs_within_radius(signed_values, radius)
    )
    assert reference_connected_components(signed_values, edges) == expected
    assert 3 < len(set(expected.values())) < len(signed_values) - 50


def test_groups_include_transitive_near_duplicates(spark):
    words = generate_text(0, 300).split()
    texts = list(EDGE_CASE_TEXTS)
    for step in range(80):
        words[step * 3] = f"edit{step}"
        texts.append(" ".join(words))
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts).selectExpr("*", "0 AS fingerprint")
    )
    actual = {
        doc_id: component for doc_id, (_, component) in collect_by_id(groups_df).items()
    }
    assert actual == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 2
        for doc_id, root_id in actual.items()
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (5, text_b),
        *[(None, text_c)] * 2,
    ]
    rows += [(7, None), (8, " "), *((doc_id, text_d) for doc_id in range(100, 400))]
    docs_df = make_documents_df_with_ids(spark, rows).selectExpr(
        "'x' AS fingerprint", "*", "1 AS first", "2 AS aside"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None), (100, text_d)]
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        (row for row in set(docs_df.collect()) if row[1:3] in expected), key=str
    )


def test_deduplication_shuffles_texts_once(spark, like_a_cluster):
    plan = get_executed_plan(drop_near_duplicates(make_documents_df(spark, ["a", "b"])))
    assert plan.index("Window") < plan.index("Exchange")


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_documents(spark, medium_dir):
    fingerprints = {
        row["doc_id"]: simhash(row["text"].encode())
        for row in read_table_rows(medium_dir)
    }
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    assert collect_by_id(queries.simhash_groups(spark, medium_dir)) == {
        doc_id: (f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
