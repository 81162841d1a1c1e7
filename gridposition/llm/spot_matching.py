"""Near-duplicate clustering with an exact set-similarity self-join on spot signatures.

Three filters prune the search without missing a pair. Length filter: similar sets have similar
sizes, so the inverted index is partitioned by size and a set probes only its own partition and the
next. Prefix filter: similar sets share one of their few rarest signatures, so only those are
indexed. Positional filter: a pair is dropped if too few signatures remain after a shared one to
reach the threshold.

A posting list is never expanded into all its pairs. Its entries are first compared with a single
pivot, which clusters a group of near duplicates in linear time. Only entries that are still in
different clusters are then compared with each other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    log,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from gridposition.llm.spotsigs import SpotSignatures, add_signatures, multiset_jaccard
from gridposition.operators.components import connected_components
from gridposition.operators.groups import join_null_safe
from gridposition.storage.scratch import checkpoint_to_parquet

SIMILARITY_THRESHOLD = 0.8

_POSTING_LIST_KEY = ["partition", "signature"]
_EPSILON = 1e-9


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    scheme: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two documents are connected if their ``multiset_jaccard`` is at least ``threshold``. Null and
    empty texts form one cluster, duplicate rows are preserved, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("need 0 < threshold <= 1")
    with_signatures = add_signatures(docs.select("doc_id", "text"), scheme=scheme)
    node = unhex(sha2(col("signatures").cast("string"), 256)).alias("node")
    doc_nodes = checkpoint_to_parquet(
        with_signatures.select("doc_id", node, "signatures"), "signatures"
    )
    signature_sets = checkpoint_to_parquet(
        doc_nodes.drop("doc_id").dropDuplicates(["node"]), "signature-sets"
    )
    index = checkpoint_to_parquet(
        _build_inverted_index(signature_sets, threshold), "signature-index"
    )

    pivots = index.groupBy(_POSTING_LIST_KEY).agg(F.min("entry").alias("other"))
    edges = checkpoint_to_parquet(
        _filter_similar_pairs(
            join_null_safe(index, pivots, _POSTING_LIST_KEY), signature_sets, threshold
        ),
        "links",
    )
    candidates = _generate_candidate_pairs(
        _with_component_roots(index, edges), threshold
    )
    with_roots = _with_component_roots(
        doc_nodes,
        edges.union(_filter_similar_pairs(candidates, signature_sets, threshold)),
    )
    cluster_ids = with_roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return join_null_safe(
        with_roots.select("doc_id", "root"), cluster_ids, ["root"]
    ).drop("root")


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's prefix, recording the set size and the signatures left at each position."""
    exploded = signature_sets.select("node", explode("signatures").alias("signature"))
    with_counts = join_null_safe(
        exploded, exploded.groupBy("signature").count(), ["signature"]
    )
    rarest_first = sort_array(collect_list(struct("count", "signature")))
    sorted_sets = with_counts.groupBy("node").agg(rarest_first.alias("items"))

    size = F.size("items")
    prefix_length = (size - ceil(size * threshold - _EPSILON) + 1).cast("int")
    size_partition = floor(log(col("size")) / (_EPSILON - math.log(threshold)))
    entry = struct("node", "size", (col("size") - col("pos")).alias("rest"))
    return (
        sorted_sets.select(
            "node", size.alias("size"), posexplode(F.slice("items", 1, prefix_length))
        )
        .where(col("col.count") > 1)
        .withColumn("partition", explode(array(size_partition, size_partition + 1)))
        .select("partition", "col.signature", "node", entry.alias("entry"))
    )


def _with_component_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    with_roots = join_null_safe(df, connected_components(edges), ["node"], "left")
    return with_roots.withColumn("root", coalesce("root", "node"))


def _generate_candidate_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Return candidate (``entry``, ``other``) pairs that share a posting list but not a cluster.

    The smaller of two similar sets shares a signature with the larger within about the first half
    of its prefix. Boilerplate sorts last in the prefix, so sets that share nothing else are never
    paired. A cluster is expanded into its members only if its best-case bounds pass the filters.
    """
    size = col("other.size")
    remaining = col("other.rest")
    others = index.select(
        *_POSTING_LIST_KEY, col("root").alias("class"), col("entry").alias("other")
    )
    others = others.where(
        remaining >= size * (2 * threshold / (1 + threshold)) - _EPSILON
    )
    best_case = struct(F.min(size).alias("size"), F.max(remaining).alias("rest"))
    cluster_bounds = others.groupBy(*_POSTING_LIST_KEY, "class").agg(
        best_case.alias("other")
    )

    is_candidate = (size <= col("entry.size")) & _passes_positional_filter(threshold)
    probes = join_null_safe(index, cluster_bounds, _POSTING_LIST_KEY).where(
        col("class") != col("root")
    )
    probes = probes.where(is_candidate).drop("other")
    return join_null_safe(probes, others, [*_POSTING_LIST_KEY, "class"]).where(
        is_candidate
    )


def _filter_similar_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes of the (``entry``, ``other``) pairs that meet the similarity threshold."""
    candidates = (
        pairs.where(
            _passes_positional_filter(threshold)
            & (col("entry.node") != col("other.node"))
        )
        .select(col("entry.node").alias("one"), col("other.node").alias("other"))
        .distinct()
    )
    for side in ("one", "other"):
        side_sets = signature_sets.select(
            col("node").alias(side), col("signatures").alias(f"{side}_set")
        )
        candidates = join_null_safe(candidates, side_sets, [side])
    is_similar = multiset_jaccard("one_set", "other_set", threshold) >= threshold
    return candidates.where(is_similar).select("one", "other")


def _passes_positional_filter(threshold: float) -> Column:
    """Check that enough signatures remain, assuming this is the first one the two sets share."""
    min_overlap = (col("entry.size") + col("other.size")) * (
        threshold / (1 + threshold)
    )
    return least("entry.rest", "other.rest") >= min_overlap - _EPSILON
