"""Aggregate readings into each plant's daily surplus or deficit.

Readings are summed without deduplication. A null kWh adds nothing, but its day still appears in
the output. Sums are partially aggregated before the shuffle, so even a plant with a third of all
readings causes no skew downstream.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from gridposition.functions.quantities import or_zero, total
from gridposition.market import PORTFOLIO
from gridposition.operators.normalize import filter_with_plant_and_date

PLANT_DAY_KEYS = ["plant", "trade_date"]


def filter_portfolio(
    readings: DataFrame, plants: Sequence[str] | None = PORTFOLIO
) -> DataFrame:
    """Keep rows whose plant code exactly matches one of ``plants``; ``None`` keeps all rows."""
    return (
        readings if plants is None else readings.where(col("plant").isin(list(plants)))
    )


def daily_capacity(capacity: DataFrame) -> DataFrame:
    """Return total ``capacity_kwh`` per plant and day."""
    return (
        filter_with_plant_and_date(capacity)
        .groupBy(PLANT_DAY_KEYS)
        .agg(total("kwh").alias("capacity_kwh"))
    )


def daily_commitments(commitments: DataFrame) -> DataFrame:
    """Return total ``commitment_kwh`` per plant and day."""
    return (
        filter_with_plant_and_date(commitments)
        .groupBy(PLANT_DAY_KEYS)
        .agg(total("kwh").alias("commitment_kwh"))
    )


def join_commitments(
    daily_capacity_df: DataFrame, daily_commitments_df: DataFrame
) -> DataFrame:
    """Left join daily capacity to daily commitments; commitments without capacity are dropped.

    Both sides are already partitioned by plant and day, so the sort-merge join needs no shuffle.
    """
    return daily_capacity_df.join(
        daily_commitments_df.hint("merge"), PLANT_DAY_KEYS, "left"
    )


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Union feeds on their common columns, tagging each row with its keyword name in ``feed``."""
    first_df, *other_dfs = feeds.values()
    common_cols = [
        name for name in first_df.columns if all(name in df.columns for df in other_dfs)
    ]
    tagged_dfs = (
        df.select(lit(name).alias("feed"), *common_cols) for name, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def union_energy_feeds(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Union the capacity and commitment readings that have a plant and date, tagged by ``feed``."""
    return filter_with_plant_and_date(
        union_feeds(capacity=capacity, commitments=commitments)
    )


def sum_feed_kwh(feed_name: str, condition: Column | None = None) -> Column:
    """Sum one feed's kWh over a group of unioned readings; null if no row matches."""
    matches_feed = col("feed") == feed_name
    return F.sum(
        when(
            matches_feed if condition is None else matches_feed & condition,
            or_zero("kwh"),
        )
    )


def daily_balances(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return ``capacity_kwh`` and ``commitment_kwh`` for every plant-day in either feed."""
    return daily_capacity(capacity).join(
        daily_commitments(commitments), PLANT_DAY_KEYS, "full"
    )


def find_unmatched_days(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return plant-days found in only one feed, with the ``reason``: no_capacity or no_commitments."""
    reason = when(isnull("capacity_kwh"), "no_capacity").when(
        isnull("commitment_kwh"), "no_commitments"
    )
    balances = daily_balances(capacity, commitments)
    return balances.withColumn("reason", reason).dropna(subset="reason")


def net_energy(balances: DataFrame) -> DataFrame:
    """Add ``net_kwh``: positive for a surplus, null if capacity or commitment is null."""
    return balances.withColumn("net_kwh", col("capacity_kwh") - col("commitment_kwh"))


def position_from_balances(balances: DataFrame) -> DataFrame:
    """Keep balances with capacity and add ``net_kwh``. Only days with capacity are reported."""
    return net_energy(balances.where(col("capacity_kwh").isNotNull()))


def daily_position(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return capacity, commitment and net energy for each plant-day with capacity readings."""
    return net_energy(
        join_commitments(daily_capacity(capacity), daily_commitments(commitments))
    )


def daily_nets(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return the position for plant-days present in both feeds, the input to most analyses."""
    return daily_position(capacity, commitments).where(
        col("commitment_kwh").isNotNull()
    )
