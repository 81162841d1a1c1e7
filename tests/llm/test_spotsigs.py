import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from gridposition.llm.spot_matching import find_near_duplicate_clusters
from gridposition.llm.spotsigs import (
    ANCHORS,
    FUNCTION_WORDS,
    SpotSignatures,
    add_signatures,
    signatures_to_hex,
    multiset_jaccard,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
    make_documents_df_with_ids,
)


def plain_chains(text):
    """Return the multiset of unhashed SpotSigs word chains, as a reference implementation."""
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    anchors = set(ANCHORS.encode().split())
    stopwords = anchors | set(FUNCTION_WORDS.encode().split())
    chains = Counter([text] if text and not words else [])
    for i, word in enumerate(words):
        if word in anchors or anchors.isdisjoint(words[max(i - 24, 0) : i]):
            content_words = [
                next_word
                for next_word in words[i + 1 : i + 200]
                if next_word not in stopwords
            ]
            chains[word, *content_words[:3]] += 1
    return chains


def reference_jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total() if left or right else 1.0


def generate_edited_versions(seed, words, num_versions):
    rng = random.Random(seed)
    words = generate_text(seed, words).split()
    for _ in range(num_versions):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(6)] = generate_text(
            rng.random(), rng.randrange(8)
        ).split()
        yield " ".join(words)


def test_chains_skip_function_words_and_count_repeats():
    extractor = SpotSignatures(spot_distance=2, chain_length=1)
    texts = [
        "The cat of Lima",
        "the DOG, and... LIMA!",
        "the cat Lima the cat Lima",
        "a cat Lima",
    ]
    baseline, equivalent, repeated, different_anchor = extractor.of(
        pa.array(texts)
    ).to_pylist()
    assert len(baseline) == 1
    assert (equivalent, repeated) == (baseline, [baseline[0], baseline[0] + 1])
    assert different_anchor != baseline


def test_similarity_matches_reference_multiset_jaccard(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "ab " * 2000,
        *generate_edited_versions(1, 90, 5),
        generate_text(2, 9000),
    ]
    pairs = [*combinations(texts, 2), *zip(texts, texts, strict=True)]
    pairs_df = spark.createDataFrame(pairs, "one string, other string").selectExpr(
        "*", "0 AS a"
    )
    signatures_df = add_signatures(pairs_df.coalesce(2), {"one": "a", "other": "b"})
    signatures_match = signatures_to_hex("a") == signatures_to_hex("b")
    actual = signatures_df.select(
        multiset_jaccard("a", "b"), multiset_jaccard("a", "b", 0.8), signatures_match
    ).collect()
    chains = {text: plain_chains(text) for text in texts}
    for (left, right), (exact, pruned, is_match) in zip(pairs, actual, strict=True):
        assert exact == pytest.approx(
            reference_jaccard_similarity(chains[left], chains[right])
        )
        assert pruned == exact or (pruned == 0 and exact < 0.8)
        assert is_match == (exact == 1)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_clusters_match_brute_force_pairwise_comparison(spark, threshold):
    texts = [
        text
        for seed in range(12)
        for text in generate_edited_versions(seed, 20 + 9 * seed, 14)
    ]
    texts = [
        *random.Random(0).sample(texts, 110),
        *EDGE_CASE_TEXTS,
        *[generate_text(99, 40)] * 30,
    ]
    chains = list(map(plain_chains, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_jaccard_similarity(chains[a], chains[b]) >= threshold
    ]
    actual = collect_by_id(
        find_near_duplicate_clusters(make_documents_df(spark, texts), threshold)
    )
    expected = reference_connected_components(range(len(texts)), edges)
    assert {doc_id: row[0] for doc_id, row in actual.items()} == expected


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, "a b"), (3, "a b"), (3, "a b"), (4, None)]
    docs_df = make_documents_df_with_ids(spark, rows).selectExpr(
        "*", "0 AS node", "0 AS class_id"
    )
    actual = find_near_duplicate_clusters(docs_df, threshold=1).collect()
    assert Counter(actual) == {(None, 3): 1, (3, 3): 2, (4, 4): 1}
    assert find_near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()
