"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    median,
    rint,
    shiftright,
    sort_array,
    when,
)

from gridposition.operators.calendar import day_window


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    lower = shiftright(size - 1, 1)
    upper = shiftright(size, 1)
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def with_trailing_median(
    daily_df: DataFrame, output_col: str, value_col: str, days: int
) -> DataFrame:
    """Add the per-plant median over the previous ``days`` days, excluding the current day."""
    window_values = collect_list(value_col).over(
        day_window("plant").rangeBetween(-days, -1)
    )
    return daily_df.withColumn(output_col, sort_array(window_values)).withColumn(
        output_col, sorted_array_median(col(output_col))
    )


def weekday_effects(daily_df: DataFrame, deviation: Column) -> list[float]:
    """Compute the median ``deviation`` per weekday, Monday first, or 0 where there is no data.

    Deviations are clipped to [-2, 2] and quantized to steps of 0.0001, which bounds the aggregation
    state and keeps the result independent of partitioning.
    """
    quantized = rint(clip(deviation, 2.0) * 10_000)
    medians = dict(
        daily_df.groupBy(F.weekday("trade_date"))
        .agg(median(quantized) / 10_000)
        .collect()
    )
    return [medians.get(weekday) or 0.0 for weekday in range(7)]


def weekday_effect(effects: Sequence[float]) -> Column:
    """Look up the effect for the weekday of ``trade_date`` in the seven ``effects``."""
    return lit(list(effects))[F.weekday("trade_date")]
