"""Exact medians of positive values in groups of any size.

A coarse histogram first narrows each group's median down to a bracket a few percent wide. Only
the values inside the bracket then need sorting, and that sort is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log2

from gridposition.operators.groups import with_running_totals

# Doubles span about 2,100 octaves (powers of two), which bounds the number of bins per group.
_BINS_PER_OCTAVE = 16


def _contains_median(cumulative_count: Column) -> Column:
    """Check whether the ``copies`` rows ending at ``cumulative_count`` include a median position."""
    group_size = col("size")
    return (2 * cumulative_count >= group_size) & (
        2 * (cumulative_count - col("copies")) <= group_size
    )


def compute_median_brackets(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the bracket from ``low`` to ``high`` that contains each group's median.

    Also returns the group's row count (``size``), its maximum value (``peak``) and the number of
    rows below the bracket (``below``).
    """
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, floor(log2(value_col) * _BINS_PER_OCTAVE).alias("bin"))
        .agg(
            count("*").alias("copies"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .withColumns(
            {
                "through": F.sum("copies").over(group_window.orderBy("bin")),
                "size": F.sum("copies").over(group_window),
                "peak": F.max("high").over(group_window),
            }
        )
        .where(_contains_median(col("through")))
        .groupBy(*keys, "size", "peak")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min(col("through") - col("copies")).alias("below"),
        )
    )


def compute_exact_medians(
    bracketed_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``median`` from rows joined to their bracket; rows outside it are ignored."""
    value_counts_df = (
        bracketed_df.where(col(value_col).between(col("low"), col("high")))
        .groupBy(*keys, "size", "below", value_col)
        .agg(count("*").alias("copies"))
    )
    return (
        with_running_totals(value_counts_df, keys, [value_col], rank=col("copies"))
        .where(_contains_median(col("below") + col("rank_through")))
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
