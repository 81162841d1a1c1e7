"""Window functions over daily data. Partitions are bounded at one row per key per day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, row_number, unix_date


def day_window(*keys: str) -> WindowSpec:
    """Return a per-key window ordered by date, with ``rangeBetween`` bounds in calendar days."""
    return Window.partitionBy(*keys).orderBy("day_no")


def with_day_number(daily_df: DataFrame) -> DataFrame:
    """Add ``day_no``, the sort key of ``day_window``, as a column so all windows share one sort."""
    return daily_df.withColumn("day_no", unix_date("trade_date"))


def lag_days(value: Column | str, days: int, *keys: str) -> Column:
    """Return the key's value exactly ``days`` calendar days earlier, or null if it has no row."""
    return first(value).over(day_window(*keys).rangeBetween(-days, -days))


def find_consecutive_runs(
    daily_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the start, end, length and ``agg_exprs`` of each key's runs of consecutive days."""
    # Gaps and islands: the day number minus the row number is constant within a run.
    run_id = col("day_no") - row_number().over(day_window(*keys))
    return (
        with_day_number(daily_df)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            *agg_exprs,
        )
        .drop("run")
    )
