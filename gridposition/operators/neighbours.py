"""Approximate nearest neighbour search using random space-filling curves.

Based on Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012).
Points are sorted along several randomly rotated and shifted Z-order curves, each curve is split
into equal-sized blocks, and each point's candidates from its blocks are merged. Cost is linear in
the number of points, even with many duplicates, and the result is exact if they fit in one block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, floor, posexplode

from gridposition.operators.groups import top_n_per_group, with_row_numbers

_Z_ORDER_BITS = 16


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_z_values(points: np.ndarray, seed: tuple[int, int]) -> list[bytes]:
    """Return the Z-values of points in the unit ball, on the random curve determined by ``seed``."""
    rng = np.random.default_rng(seed)
    dimensions = points.shape[1]
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    unit_cube_points = (points @ rotation + rng.uniform(1, 3, dimensions)) / 4
    quantized = np.clip(
        unit_cube_points * 2**_Z_ORDER_BITS, 0, 2**_Z_ORDER_BITS - 1
    ).astype(np.uint16)
    bit_planes = (
        quantized[:, None, :]
        >> np.arange(_Z_ORDER_BITS - 1, -1, -1, dtype=np.uint16)[:, None]
    ) & 1
    return [
        row.tobytes()
        for row in np.packbits(bit_planes.reshape(len(points), -1), axis=1)
    ]


def _find_nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return each point's ``k`` nearest neighbours in the block, breaking ties by lowest id."""
    block = block.sort_by("id")
    points = _to_matrix(block["vector"].combine_chunks())
    k = min(k, len(points) - 1)
    centred = points - points.mean(axis=0)
    distance_scores = np.square(centred).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.inf)
    query_idx = np.repeat(np.arange(len(points)), k)
    neighbour_idx = np.empty((len(points), k), dtype=np.int64)
    for rank in range(k):
        neighbour_idx[:, rank] = distance_scores.argmin(axis=1)
        distance_scores[np.arange(len(points)), neighbour_idx[:, rank]] = np.inf
    neighbour_idx = neighbour_idx.ravel()
    return pa.table(
        {
            "id": block["id"].take(query_idx),
            "neighbour": block["id"].take(neighbour_idx),
            "distance": np.linalg.norm(
                points[query_idx] - points[neighbour_idx], axis=1
            ),
        }
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    num_curves: int = 8,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``id, place, neighbour, distance`` for each point's ``k`` approximate nearest neighbours.

    Args:
        points: Rows with a unique ``id`` and a ``vector`` whose norm is at most 1.
        num_curves: Number of Z-order curves. More curves improve recall at proportional cost.
        block_size: Maximum number of points a task compares at a time; must exceed ``2 * k``.
    """

    def encode_vectors(vectors: pa.Array) -> pa.Array:
        z_values_by_curve = [
            _compute_z_values(_to_matrix(vectors), (seed, curve))
            for curve in range(num_curves)
        ]
        return pa.array(zip(*z_values_by_curve), pa.list_(pa.binary()))

    def search_block(block: pa.Table) -> pa.Table:
        return _find_nearest_in_block(block, k)

    z_values = posexplode(arrow_udf(encode_vectors, "array<binary>")("vector")).alias(
        "curve", "z"
    )
    num_points = col("row_total")
    block_id = floor((col("row_no") - 1) * ceil(num_points / block_size) / num_points)
    id_type = dict(points.dtypes)["id"]
    candidates_df = (
        with_row_numbers(
            points.select("id", "vector", z_values), ["curve"], ["z", "id"]
        )
        .select("curve", block_id.alias("block"), "id", "vector")
        .groupBy("curve", "block")
        .applyInArrow(
            search_block, f"id {id_type}, neighbour {id_type}, distance double"
        )
        .repartition("id")
        .groupBy("id", "neighbour")
        .agg(F.min("distance").alias("distance"))
    )
    nearest_df = top_n_per_group(candidates_df, ["id"], ["distance", "neighbour"], k)
    return nearest_df.select("id", "place", "neighbour", "distance")
