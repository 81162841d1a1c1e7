"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (LSH).

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Pagh,
"Locality-sensitive Hashing without False Negatives" (2016). For a radius r, each bit is assigned a
non-zero label in GF(2)^(r+1), and each non-zero vector v defines a table that hashes the bits whose
label has an odd dot product with v. Any r labels are orthogonal to some v, so two fingerprints
within Hamming distance r share a bucket in that table. There are no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively by applying
the same scheme to the bits their table did not hash (the free bits), so no task compares more than
``bucket_size`` fingerprints at once. Each bucket emits a spanning forest rather than all its pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)

from gridposition.llm.batches import add_arrow_columns, to_byte_strings
from gridposition.llm.columns import unpack_columns, pack_other_columns
from gridposition.llm.id_ranges import order_key
from gridposition.operators.components import connected_components
from gridposition.operators.groups import join_null_safe
from gridposition.storage.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 512

_SEED = 42
_FINGERPRINT_BITS = 64
_FINGERPRINT_MASK = (1 << _FINGERPRINT_BITS) - 1
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash by a strict bitwise majority vote of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time.
    A text shorter than ``shingle_words`` words forms one shingle, and one with no words gives zero.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the ``simhash`` of each ``text`` as a signed long (zero for null)."""

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        values = [simhash(text, shingle_words) for text in to_byte_strings(texts)]
        return [np.array(values, np.uint64).view(np.int64)]

    return add_arrow_columns(docs, ["text"], "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words, including nulls, share fingerprint
    zero. Duplicate rows are preserved. ``component_id`` is null only if all its ids are null.
    """
    hashed_df = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
    members_df = checkpoint_to_parquet(
        hashed_df.select("doc_id", "fingerprint"), "fingerprints"
    )
    components_df = _find_connected_components(members_df, max_distance, bucket_size)
    joined_df = join_null_safe(members_df, components_df, ["fingerprint"])
    return joined_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by the lower text checksum. ``docs`` is
    read twice, and its texts are shuffled once.
    """
    key_columns = {"id": order_key("doc_id"), "checksum": xxhash64("text")}
    keyed_df = pack_other_columns(docs, "doc_id", "text").withColumns(key_columns)
    hashed_df = add_fingerprints(
        keyed_df.select("doc_id", *key_columns, "text"), shingle_words
    )
    components_df = _find_connected_components(
        checkpoint_to_parquet(hashed_df.drop("text"), "fingerprints"),
        max_distance,
        bucket_size,
    )
    canonical_df = components_df.where(
        col("fingerprint") == col("first.fingerprint")
    ).select("first.*")
    # Spark also applies this window limit before the shuffle, so duplicate rows cannot cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(desc("doc_id"))
    )
    deduplicated_df = keyed_df.withColumn("copy", row_number).where(col("copy") == 1)
    return unpack_columns(
        deduplicated_df.join(canonical_df, list(key_columns), "left_semi"), docs
    )


def _find_connected_components(
    members_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``first``, the minimum row in its component."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), *members_df.columns)
    distinct_df = members_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct_df = checkpoint_to_parquet(distinct_df, "distinct-fingerprints")
    edges_df = find_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, bucket_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left")
    with_root_df = with_root_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = with_root_df.groupBy("root").agg(F.min("first").alias("first"))
    return join_null_safe(with_root_df.drop("first"), canonical_df, ["root"]).drop(
        "root"
    )


def free_bits_per_table(free_mask: int, radius: int) -> list[int]:
    """Return the mask of unhashed bits for each covering table over the bits of ``free_mask``.

    Any ``radius`` bits of ``free_mask`` are contained in at least one of the returned masks.
    """
    vectors = range(1, 2 << radius)
    # Assign unit vectors first so every table hashes at least one bit, even when few bits remain.
    labels = sorted(vectors, key=int.bit_count)
    bits = [
        1 << position
        for position in range(_FINGERPRINT_BITS)
        if free_mask >> position & 1
    ]
    labeled_bits = [(bit, labels[i % len(labels)]) for i, bit in enumerate(bits)]
    return [
        sum(bit for bit, label in labeled_bits if (label & vector).bit_count() % 2 == 0)
        for vector in vectors
    ]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within Hamming distance ``radius``.
    ``fingerprints`` must have a ``fingerprint`` column with unique values.
    """
    if radius < 0 or bucket_size < 1 << radius:
        raise ValueError("need radius >= 0 and bucket_size >= 2 ** radius")
    oversized_df = fingerprints.withColumn(
        "free", lit(_to_signed_long(_FINGERPRINT_MASK)).cast("long")
    )
    free_masks, bucket_dfs = [_FINGERPRINT_MASK], []
    while free_masks:
        members_df = checkpoint_to_parquet(
            _find_colliding_buckets(oversized_df, free_masks, radius), "buckets"
        )
        small_df = members_df.where(col("size") <= bucket_size)
        bucket_dfs.append(
            small_df.groupBy("free", "key").agg(
                collect_list("fingerprint").alias("all")
            )
        )
        oversized_df = members_df.where(col("size") > bucket_size)
        # This collect is bounded by the number of tables at this level, regardless of data size.
        free_masks = [
            row.free & _FINGERPRINT_MASK
            for row in oversized_df.select("free").distinct().collect()
        ]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for bucket in batch["all"]
                for edge in _build_spanning_forest(bucket.as_py(), radius)
            ]
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    return (
        reduce(DataFrame.union, bucket_dfs)
        .select("all")
        .mapInArrow(build_edges, "one long, other long")
    )


def _to_signed_long(bits: int) -> int:
    return bits - (1 << _FINGERPRINT_BITS) if bits >> (_FINGERPRINT_BITS - 1) else bits


def _find_colliding_buckets(
    df: DataFrame, free_masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to a bucket in each next-level table, dropping singleton buckets."""
    tables = map_from_arrays(
        lit([_to_signed_long(mask) for mask in free_masks]).cast("array<long>"),
        array(*(_next_level_tables(mask, radius) for mask in free_masks)),
    )
    members_df = df.select("fingerprint", explode(tables[col("free")]).alias("free"))
    if len(free_masks) > 1:
        # Deduplicate, since different parent tables can produce the same next-level table.
        members_df = members_df.distinct()
    members_df = members_df.withColumn("key", col("fingerprint").bitwiseOR(col("free")))
    sizes_df = members_df.groupBy("free", "key").agg(count("*").alias("size"))
    return join_null_safe(members_df, sizes_df.where(col("size") > 1), ["free", "key"])


def _next_level_tables(free_mask: int, radius: int) -> Column:
    tables = sorted(
        {_to_signed_long(mask) for mask in free_bits_per_table(free_mask, radius)}
    )
    return lit(tables).cast("array<long>")


def _build_spanning_forest(
    fingerprints: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from the smallest fingerprint of each component in a bucket to its other members."""
    unvisited = set(fingerprints)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for node in component:
            neighbors = [
                other
                for other in unvisited
                if ((other ^ node) & _FINGERPRINT_MASK).bit_count() <= radius
            ]
            unvisited.difference_update(neighbors)
            component += neighbors
        yield from ((component[0], node) for node in component[1:])
