"""Check that large-group operators match window functions and spread hot keys across tasks."""

import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, spark_partition_id

from gridposition.operators.components import connected_components
from gridposition.operators.groups import (
    join_null_safe,
    with_row_numbers,
    rank_descending,
    with_running_totals,
    with_shifted_values,
)
from gridposition.operators.medians import (
    compute_exact_medians,
    compute_median_brackets,
)
from gridposition.operators.neighbours import find_nearest_neighbours
from tests.support.compare import assert_same_rows, collect_rows


def make_ranking_window():
    return Window.partitionBy("key").orderBy(desc("value"), "id")


@pytest.fixture
def skewed(spark, like_a_cluster):
    rng = random.Random(0)
    keys = ["hot"] * 12 + [None, None, "a", "b"]
    rows = [
        (n, rng.choice(keys), rng.choice([500.0, float(rng.randint(1, 1000))]))
        for n in range(600)
    ]
    small_group_rows = [(600, "pair", 1.0), (601, "pair", 1e9), (602, "single", 7.0)]
    return spark.createDataFrame(
        rows + small_group_rows, "id int, key string, value double"
    )


def test_running_totals_match_window_sum(skewed):
    expected = skewed.select(
        "*",
        F.sum("value").over(Window.partitionBy("key")),
        F.sum("value").over(make_ranking_window()),
    )
    actual = with_running_totals(
        skewed, ["key"], [desc("value"), "id"], sum=col("value")
    )
    assert_same_rows(
        actual.select(*skewed.columns, "sum_total", "sum_through"), expected
    )


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    hot_key_df = with_row_numbers(skewed, ["key"], [desc("value"), "id"]).where(
        col("key") == "hot"
    )
    partition_sizes = Counter(
        partition_id
        for _, partition_id in collect_rows(
            hot_key_df.select("row_no", spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_shifted_values_match_window_lag(skewed):
    numbered_df = with_row_numbers(skewed, ["key"], [desc("value"), "id"])
    actual = with_shifted_values(numbered_df, ["key"], -1, before="id").select(
        "id", "before"
    )
    assert_same_rows(actual, skewed.select("id", lag("id").over(make_ranking_window())))


def test_rank_descending_matches_window_rank(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_same_rows(
        rank_descending(skewed, ["key"], "value", "rank"), skewed.select("*", rank)
    )


def test_exact_medians_match_python(skewed):
    bracketed_df = join_null_safe(
        skewed, compute_median_brackets(skewed, ["key"], "value"), ["key"]
    )
    rows = collect_rows(skewed)
    expected = {
        key: statistics.median(v for _, k, v in rows if k == key) for _, key, _ in rows
    }
    assert_same_rows(
        compute_exact_medians(bracketed_df, ["key"], "value"), expected.items()
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    nodes_by_root = {1: range(2, 4), 50: range(51, 100), 100: range(101, 300)}
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_connected_components_planning_scales_to_many_iterations(spark):
    edges_df = spark.range(10_000).select("id", (col("id") + 1).alias("next"))
    assert collect_rows(connected_components(edges_df).groupBy("root").count()) == [
        (0, 10_000)
    ]


def test_nearest_neighbours_across_blocks_with_many_duplicate_points(spark):
    rng = np.random.default_rng(0)
    centroids = rng.dirichlet(np.ones(24), 4)
    points = centroids[rng.integers(4, size=3000)] + rng.normal(0, 0.002, (3000, 24))
    points[:1000] = centroids[0]
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )

    neighbours = sorted(
        collect_rows(find_nearest_neighbours(points_df, 5, block_size=128))
    )
    actual = np.array(neighbours).reshape(3000, 5, 4)
    neighbour_ids = actual[:, :, 2].astype(int)
    distances = actual[:, :, 3]
    exact_distances = np.array(
        [np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points]
    )
    assert all(len({point_id, *ids}) == 6 for point_id, ids in enumerate(neighbour_ids))
    assert np.allclose(
        distances, np.linalg.norm(points[neighbour_ids] - points[:, None], axis=2)
    )
    assert np.mean(distances <= 1.2 * exact_distances + 1e-6) >= 0.99
