"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in a polylogarithmic number of iterations even on long chains, and the edge count never grows. Each
step is a min aggregation and a join, so no node's adjacency list is ever collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridposition.operators.groups import join_null_safe
from gridposition.storage.scratch import checkpoint_to_parquet


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest ID in its component.

    ``pairs_df`` is an edge list with two ID columns. Roots, including isolated nodes, get no row.
    """
    src, dst = (col(name) for name in pairs_df.columns)
    edges_df = pairs_df.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges_df = checkpoint_to_parquet(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_to_parquet(_small_star(_large_star(edges_df)), "edges")
    return edges_df


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = join_null_safe(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_null_safe(edges_df, _find_min_neighbours(edges_df), ["node"])
    return joined_df.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
