"""Skew-tolerant ordered operations on groups that may be too large for one task.

A window function sends each group to a single task. That is fine for one plant's days, which are
bounded by the calendar, but not for one day's plants or one unit's readings. These operators give
the same results while distributing a large group across many tasks. Null keys also form groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from gridposition.functions.quantities import or_zero
from gridposition.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]

# This many narrow rows can be grouped and sorted in a few hundred megabytes of memory.
ROWS_PER_TASK = 1 << 20


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that expensive per-row processing uses every core.

    A scan that already has enough partitions, as any large one does, is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= 2 * num_cores
        else rows.repartition(num_cores, key)
    )


def deal(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition many small groups by ``keys``, with at most about ``ROWS_PER_TASK`` rows per task.

    Spark sizes partitions by compressed bytes, which is a poor estimate of the memory readings use.
    A later grouping by ``keys`` or a superset of them needs no further shuffle. If ``row_count`` is
    omitted, the rows are counted first.
    """
    num_partitions = (
        rows.count() if row_count is None else row_count
    ) // ROWS_PER_TASK + 1
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``right_df`` on ``keys``, treating null keys as equal.

    A null-safe join also forces a separate shuffle of an aggregated side, without which adaptive
    query execution cannot split a skewed key.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes a rank limit of up to 1000 down to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add running totals of non-null ``amounts`` per group. ``order_by`` must have no ties.

    A keyword ``x`` adds ``x_through``, the sum up to and including the row, and ``x_total``, the
    group total. Rows are range-partitioned evenly; each partition computes a local running total
    and offsets it by the subtotals of the preceding partitions.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to give both downstream branches the same partitions.
    partitioned_df = checkpoint(partitioned_df)
    offsets_df = _compute_range_offsets(partitioned_df, keys, amounts)

    segment_key = struct("_range", *keys)
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_through": col(f"_{name}_before") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.withColumn("_piece", segment_key)
        .join(
            offsets_df.withColumn("_piece", segment_key).drop("_range", *keys), "_piece"
        )
        .withColumns(running_totals)
        .drop("_piece", "_range", *(f"_{name}_before" for name in amounts))
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], amounts: dict[str, Column]
) -> DataFrame:
    """Return each amount's sum over preceding partitions and its total, per group and partition."""
    subtotals_df = partitioned_df.groupBy("_range", *keys).agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = []
    for name in amounts:
        subtotal = F.sum(f"_{name}")
        columns.append(
            or_zero(subtotal.over(preceding_window)).alias(f"_{name}_before")
        )
        columns.append(subtotal.over(group_window).alias(f"{name}_total"))
    return subtotals_df.select("_range", *keys, *columns)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``row_total``, the group size."""
    numbered_df = with_running_totals(rows, keys, order_by, row=lit(1))
    return numbered_df.withColumnRenamed("row_through", "row_no")


def with_shifted_values(
    numbered_df: DataFrame, keys: Sequence[str], row_offset: int, **values: str
) -> DataFrame:
    """Add ``values`` from ``row_offset`` rows ahead, like ``lead``, or like ``lag`` if negative."""
    shifted_df = numbered_df.select(
        *keys,
        (col("row_no") - row_offset).alias("row_no"),
        *(col(column).alias(name) for name, column in values.items()),
    )
    return join_null_safe(numbered_df, shifted_df, [*keys, "row_no"], "left")


def rank_descending(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add ``name``, the descending rank of ``value_col`` within each group.

    The rank is 1 plus the number of rows with a higher value, or null if the value is null.
    """
    value_counts_df = (
        rows.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("tied"))
    )
    ranks_df = with_running_totals(
        value_counts_df, keys, [desc(value_col)], rank=col("tied")
    ).select(*keys, value_col, (col("rank_through") - col("tied") + 1).alias(name))
    return join_null_safe(rows, ranks_df, [*keys, value_col], "left")
