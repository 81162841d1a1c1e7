"""Per-plant time series analytics. Inputs are daily, so a group has at most one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regr_slope,
    size,
    sort_array,
    struct,
    when,
)

from gridposition.functions.money import value_in_mmcop
from gridposition.functions.quantities import safe_corr, is_constant, nan_to_null, total
from gridposition.functions.times import start_of_month
from gridposition.market import KWH_TOLERANCE
from gridposition.operators.calendar import (
    day_window,
    find_consecutive_runs,
    with_day_number,
)
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import broadcast_join_on_date


def compute_rolling_position(nets: DataFrame) -> DataFrame:
    """Compute each plant's rolling 7-day, rolling 28-day and month-to-date net position.

    Windows span calendar days, so missing days do not extend them. ``days_7d`` and ``days_28d``
    count the days included in each sum.
    """
    metrics = {}
    for days in (7, 28):
        rolling_window = day_window("plant").rangeBetween(1 - days, 0)
        metrics[f"net_{days}d_kwh"] = F.sum("net_kwh").over(rolling_window)
        metrics[f"days_{days}d"] = count("*").over(rolling_window).cast("int")
    mtd_window = day_window("plant", "trade_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    metrics["month_to_date_kwh"] = F.sum("net_kwh").over(mtd_window)
    return (
        with_day_number(nets)
        .withColumn("trade_month", start_of_month(col("trade_date")))
        .select(
            *PLANT_DAY_KEYS,
            "net_kwh",
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )


def deficit_streaks(nets: DataFrame, day_prices: DataFrame) -> DataFrame:
    """Return each plant's streaks of consecutive deficit days and the cost of each streak.

    A long streak suggests systematic overcommitment rather than chance. A day with no net position
    ends a streak, and ``unpriced_days`` are excluded from its cost.
    """
    deficit = -col("net_kwh")
    return find_consecutive_runs(
        broadcast_join_on_date(nets.where(deficit > 0), day_prices),
        ["plant"],
        F.sum(deficit).alias("deficit_kwh"),
        total(value_in_mmcop(deficit, col("price"))).alias("cost_mmcop"),
        count_if(isnull("price")).cast("int").alias("unpriced_days"),
        F.min(struct("net_kwh", "trade_date"))["trade_date"].alias("worst_date"),
    )


def compute_plant_price_sensitivity(
    nets: DataFrame, day_prices: DataFrame, min_days: int = 14
) -> DataFrame:
    """Regress each plant's net position on price; a negative slope means shorter at high prices.

    Plants with fewer than ``min_days`` priced days are dropped. The slope is null if the price is
    constant, and the correlation is null if either the price or the net position is constant.
    """
    net, price = col("net_kwh"), col("price")
    slope = when(is_constant(net), 0.0).otherwise(nan_to_null(regr_slope(net, price)))
    return (
        broadcast_join_on_date(nets, day_prices, "inner")
        .groupBy("plant")
        .agg(
            count("*").alias("day_count"),
            avg(net).alias("mean_net_kwh"),
            when(~is_constant(price), slope).alias("slope"),
            safe_corr(net, price).alias("correlation"),
        )
        .where(col("day_count") >= min_days)
    )


def smoothed_net_trend(
    nets: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Return each plant's final level and trend from Holt's linear smoothing, one step per row.

    A positive level with a negative trend indicates that the plant is heading into deficit.
    """

    def make_state(level: Column, trend: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"))

    def update_state(prev: Column, net: Column) -> Column:
        level = level_weight * net + (1 - level_weight) * (
            prev["level"] + prev["trend"]
        )
        trend = (
            trend_weight * (level - prev["level"]) + (1 - trend_weight) * prev["trend"]
        )
        return make_state(level, trend)

    def snap_to_zero(field: str) -> Column:
        value = col("final")[field]
        return (
            when(F.abs(value) < KWH_TOLERANCE, 0.0)
            .otherwise(value)
            .alias(f"{field}_kwh")
        )

    sorted_days = sort_array(collect_list(struct("trade_date", "net_kwh")))
    series = col("series")
    final_state = aggregate(
        F.slice(series, 2, size(series)), make_state(series[0], lit(0.0)), update_state
    )
    return (
        nets.groupBy("plant")
        .agg(
            count("*").alias("day_count"),
            F.max("trade_date").alias("last_date"),
            sorted_days["net_kwh"].alias("series"),
        )
        .withColumn("final", final_state)
        .select(
            "plant",
            "day_count",
            "last_date",
            snap_to_zero("level"),
            snap_to_zero("trend"),
        )
    )


def surplus_carryover(nets: DataFrame, storable_share: float = 0.25) -> DataFrame:
    """Simulate daily purchases and sales if plants can store up to a share of daily capacity.

    Each day depends on the previous day's clamped result, which a window function cannot express,
    so each plant's days are collected into an array and folded with ``aggregate``.
    """
    zero = lit(0.0)

    def append_storage_level(acc: Column, day: Column) -> Column:
        available = element_at(acc, -1) + day["net_kwh"]
        return array_append(acc, least(greatest(available, zero), day["limit"]))

    storage_limit = greatest(col("capacity_kwh") * storable_share, zero).alias("limit")
    sorted_days = sort_array(
        collect_list(struct("trade_date", "net_kwh", storage_limit))
    )
    storage_levels = aggregate(
        "days", array(zero).cast("array<double>"), append_storage_level
    )
    opening_levels = F.slice(storage_levels, 1, size("days")).alias("opening")
    available = col("opening") + col("days.net_kwh")
    limit = col("days.limit")
    return (
        nets.groupBy("plant")
        .agg(sorted_days.alias("days"))
        .select("plant", inline(arrays_zip("days", opening_levels)))
        .select(
            "plant",
            "days.trade_date",
            "days.net_kwh",
            least(greatest(available, zero), limit).alias("stored_kwh"),
            greatest(zero - available, zero).alias("buy_kwh"),
            greatest(available - limit, zero).alias("sell_kwh"),
        )
    )
