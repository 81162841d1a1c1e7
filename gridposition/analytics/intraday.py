"""Detect hourly shortfalls that daily totals can hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    flatten,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from gridposition.functions.hourly import (
    HOURS,
    array_sum,
    aggregate_hourly_arrays,
    sum_by_hour,
)
from gridposition.functions.quantities import or_zero, total
from gridposition.market import KWH_TOLERANCE
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.position import PLANT_DAY_KEYS


def _aggregate_hourly(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate readings by key into a ``kwh`` total and an ``hours`` array of hourly totals."""
    return (
        filter_with_plant_and_date(readings)
        .select(*keys, F.hour("ts").alias("hour"), or_zero("kwh").alias("kwh"))
        .groupBy(keys)
        .agg(sum_by_hour("hour", "kwh").alias("hours"), F.sum("kwh").alias("kwh"))
    )


def _spread_over_hours(hourly_kwh: Column, start_hours: Column) -> Column:
    """Spread each reading evenly over the hours until the next one, zero-filling leading hours."""
    end_hours = array_append(F.slice(start_hours, 2, len(HOURS)), len(HOURS))
    periods = zip_with(
        start_hours,
        end_hours,
        lambda start, end: array_repeat(hourly_kwh[start] / (end - start), end - start),
    )
    return concat(array_repeat(lit(0.0), start_hours[0]), flatten(periods))


def _compute_hourly_balances(
    capacity: DataFrame, commitments: DataFrame, how: str
) -> DataFrame:
    """Join the feeds by plant-day and compute ``net_kwh`` and the hourly balances.

    ``available``, ``needed`` and ``short`` are hourly arrays. A capacity reading applies until the
    unit's next reading or the end of the day. ``short`` is null for hours without a shortfall, and
    any value that depends on a missing feed is also null.
    """
    hourly_kwh = col("hours")
    start_hours = col("starts")
    hourly_capacity = (
        _aggregate_hourly(capacity, [*PLANT_DAY_KEYS, "unit"])
        .withColumn(
            "starts",
            F.filter(lit(list(HOURS)), lambda hour: hourly_kwh[hour].isNotNull()),
        )
        .withColumn("hours", _spread_over_hours(hourly_kwh, start_hours))
        .groupBy(PLANT_DAY_KEYS)
        .agg(
            aggregate_hourly_arrays("sum", "hours").alias("available"),
            F.sum("kwh").alias("capacity_kwh"),
        )
    )
    hourly_deficit = zip_with(
        hourly_kwh,
        "available",
        lambda committed, available: or_zero(committed) - available,
    )
    return (
        _aggregate_hourly(commitments, PLANT_DAY_KEYS)
        .join(hourly_capacity, PLANT_DAY_KEYS, how)
        .select(
            *PLANT_DAY_KEYS,
            (col("capacity_kwh") - col("kwh")).alias("net_kwh"),
            "available",
            hourly_kwh.alias("needed"),
            transform(hourly_deficit, lambda kwh: when(kwh > KWH_TOLERANCE, kwh)).alias(
                "short"
            ),
        )
    )


def compute_intraday_shortfall(
    capacity: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Summarize when and by how much commitments exceed capacity for each plant-day in both feeds.

    For example, a solar plant with overnight commitments can be short for hours even though its
    daily net position is positive.
    """
    short_hours = transform("short", lambda kwh, hour: when(kwh.isNotNull(), hour))
    return _compute_hourly_balances(capacity, commitments, "inner").select(
        *PLANT_DAY_KEYS,
        size(array_compact("short")).alias("short_hours"),
        array_sum("short").alias("shortfall_kwh"),
        array_min(short_hours).alias("first_short_hour"),
        "net_kwh",
    )


def compute_hourly_reserve_margin(
    capacity: DataFrame, commitments: DataFrame
) -> DataFrame:
    """Aggregate fleet capacity and commitments by day and hour to identify low-margin hours.

    Plant-days from either feed are included, so a day's hourly values sum to each feed's total.
    ``reserve_margin`` is spare capacity as a fraction of commitments. ``unknown_capacity_kwh`` is
    the energy committed by plants that declared no capacity that day. ``shortfall_kwh`` is the
    energy that plants with a known shortfall need from other plants in that hour.
    """
    total_capacity = total("each.available")
    total_commitment = total("each.needed")
    hourly_arrays = (
        coalesce(name, array()).alias(name) for name in ("available", "needed", "short")
    )
    exploded_hours = posexplode(arrays_zip(*hourly_arrays)).alias("hour", "each")
    return (
        _compute_hourly_balances(capacity, commitments, "full")
        .select("trade_date", isnull("available").alias("undeclared"), exploded_hours)
        .groupBy("trade_date", "hour")
        .agg(
            total_capacity.alias("capacity_kwh"),
            total_commitment.alias("commitment_kwh"),
            total("each.needed", where=col("undeclared")).alias("unknown_capacity_kwh"),
            when(total_commitment > 0, total_capacity / total_commitment - 1).alias(
                "reserve_margin"
            ),
            count("each.short").alias("short_plants"),
            total("each.short").alias("shortfall_kwh"),
        )
    )
