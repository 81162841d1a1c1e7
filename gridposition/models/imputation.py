"""Imputation of missing capacity readings, which the report would otherwise count as zero."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    median,
    nullif,
    some,
    sort_array,
    weekday,
    when,
)

from gridposition.functions.quantities import finite_or_null
from gridposition.functions.times import time_of_day
from gridposition.models.features import sorted_array_median
from gridposition.operators.groups import deal, join_null_safe
from gridposition.operators.normalize import filter_with_plant_and_date, truncate_to_day
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.revisions import SLOT_KEYS
from gridposition.storage.scratch import checkpoint_to_parquet

_UNIT_DAY_KEYS = ["plant", "unit", "trade_date"]
_UNIT_TIME_OF_DAY_KEYS = ["plant", "unit", "clock"]
# Readings of at least this multiple of the typical value are ignored as decimal point errors.
_SPIKE_RATIO = 5


def is_wednesday_noon() -> Column:
    """Return the default holdout condition, which matches Wednesday slots at 12:00."""
    return (weekday("trade_date") == 2) & (col("clock") == expr("INTERVAL 12 HOURS"))


def impute_missing_capacity(
    capacity: DataFrame, hold_out: Column | None = None
) -> DataFrame:
    """Impute every slot with a missing value, plus a holdout set for measuring the error.

    Each estimate is the unit's median at that time of day, scaled by the ratio of its other
    readings that day to their medians. If the whole day is missing, the ratio falls back to that
    of the plant's other units.

    Args:
        hold_out: A condition on ``trade_date`` and ``clock``, the interval since midnight. Matching
            slots are hidden from the model and also imputed.
    """
    readings_df = filter_with_plant_and_date(capacity).select(
        *SLOT_KEYS, "kwh", time_of_day(col("ts")).alias("clock")
    )
    row_count = readings_df.count()
    is_held_out = is_wednesday_noon() if hold_out is None else hold_out
    slots_df = _with_ratio(
        _slots(deal(readings_df, _UNIT_TIME_OF_DAY_KEYS, row_count), is_held_out)
    )
    context_ratios = when(col("is_wanted"), _context_ratios())
    context_df = checkpoint_to_parquet(
        deal(slots_df, _UNIT_DAY_KEYS, row_count).withColumn("hints", context_ratios),
        "slots",
    )
    plant_ratios_df = (
        context_df.groupBy(PLANT_DAY_KEYS)
        .agg(avg("ratio").alias("plant_ratio"), some("is_wanted").alias("has_wanted"))
        .where("has_wanted")
    )
    to_impute_df = context_df.where("is_wanted")
    scale = coalesce(
        sorted_array_median(sort_array(array_compact("hints"))), "plant_ratio", lit(1.0)
    )
    return join_null_safe(to_impute_df, plant_ratios_df, PLANT_DAY_KEYS).select(
        *SLOT_KEYS,
        "held_out",
        "actual_kwh",
        coalesce(finite_or_null(col("typical") * scale), lit(0.0)).alias(
            "estimated_kwh"
        ),
    )


def _slots(readings: DataFrame, hold_out: Column) -> DataFrame:
    """Average readings per slot as ``actual_kwh``; ``known_kwh`` keeps valid training values."""
    actual_kwh = col("actual_kwh")
    is_held_out = col("held_out")
    return (
        truncate_to_day(
            readings.groupBy(*SLOT_KEYS, "clock").agg(avg("kwh").alias("actual_kwh"))
        )
        .withColumn("held_out", actual_kwh.isNotNull() & hold_out)
        .withColumn("is_wanted", is_held_out | actual_kwh.isNull())
        .withColumn(
            "known_kwh",
            when(~is_held_out & (actual_kwh >= 0), finite_or_null(actual_kwh)),
        )
    )


def _with_ratio(slots_df: DataFrame) -> DataFrame:
    """Replace ``known_kwh`` with the unit's time-of-day median, ``typical``, and its ``ratio``."""
    known_kwh = col("known_kwh")
    # Window partitions are bounded: a unit has one slot per day at each time of day.
    median_kwh = median(nullif(known_kwh, lit(0.0))).over(
        Window.partitionBy(_UNIT_TIME_OF_DAY_KEYS)
    )
    ratio = known_kwh / col("typical")
    return (
        slots_df.withColumn("typical", median_kwh)
        .withColumn("ratio", when(ratio < _SPIKE_RATIO, ratio))
        .drop("known_kwh", "clock")
    )


def _context_ratios() -> Column:
    """Return the forward-filled, backward-filled and mean ratios within each unit-day."""
    unit_day_window = Window.partitionBy(_UNIT_DAY_KEYS)

    def last_non_null_ratio(order_by: Column) -> Column:
        fill_window = unit_day_window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return last("ratio", ignorenulls=True).over(fill_window)

    return array(
        last_non_null_ratio(asc("ts")),
        last_non_null_ratio(desc("ts")),
        avg("ratio").over(unit_day_window),
    )
