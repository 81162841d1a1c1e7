"""Outage detection and reliability metrics for generating units.

A unit is in outage on a day if it has non-null capacity readings and all of them are zero. On a day
with no non-null reading its status is unknown, which ends both outage and in-service streaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, when

from gridposition.functions.quantities import or_zero, total
from gridposition.market import CAPACITY, COMMITMENTS
from gridposition.operators.calendar import find_consecutive_runs
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.position import union_energy_feeds

_UNIT_KEY = ["plant", "unit"]


def _is_out(capacity_kwh: Column) -> Column:
    return every(capacity_kwh == 0).alias("is_out")


def find_capacity_outages(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return each unit's runs of consecutive outage days and the energy committed during them."""
    feed = col("feed")
    unit_days = (
        union_energy_feeds(capacity, commitments)
        .groupBy(*_UNIT_KEY, "trade_date")
        .agg(
            _is_out(when(feed == CAPACITY, col("kwh"))),
            total("kwh", where=feed == COMMITMENTS).alias("committed_kwh"),
        )
    )
    return find_consecutive_runs(
        unit_days.where("is_out"),
        _UNIT_KEY,
        F.sum("committed_kwh").alias("committed_kwh"),
    )


def compute_unit_reliability(capacity: DataFrame) -> DataFrame:
    """Compute outage frequency and duration per unit, to assess how much capacity is safe to sell.

    ``availability`` is the fraction of the unit's ``known_days`` without an outage.
    """
    unit_days = (
        filter_with_plant_and_date(capacity)
        .where(col("kwh").isNotNull())
        .groupBy(*_UNIT_KEY, "trade_date")
        .agg(_is_out(col("kwh")))
    )
    outage_days = when(col("is_out"), col("day_count"))
    return (
        find_consecutive_runs(unit_days, [*_UNIT_KEY, "is_out"])
        .groupBy(_UNIT_KEY)
        .agg(
            F.sum("day_count").alias("known_days"),
            total(outage_days).alias("outage_days"),
            count(outage_days).alias("outages"),
            or_zero(F.max(outage_days)).alias("longest_outage_days"),
            (1 - total(outage_days) / F.sum("day_count")).alias("availability"),
        )
    )
