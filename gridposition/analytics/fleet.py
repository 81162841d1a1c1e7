"""Fleet-wide comparisons between plants.

Each day contains the entire fleet, so these queries avoid sorting a day in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from gridposition.functions.money import value_in_mmcop, operation_label
from gridposition.functions.quantities import total, sum_positive, sum_negative_abs
from gridposition.functions.times import start_of_month
from gridposition.market import KWH_TOLERANCE
from gridposition.operators.groups import (
    top_n_per_group,
    join_null_safe,
    with_row_numbers,
    rank_descending,
    with_running_totals,
)
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import broadcast_join_on_date
from gridposition.storage.scratch import checkpoint


def market_daily_summary(nets: DataFrame) -> DataFrame:
    """Summarize the fleet's daily surplus and deficit, with the exact median net position.

    ``seller_concentration`` is the Herfindahl index of the surplus: 1 if a single plant holds all
    of it, and near 0 if many share it evenly.
    """
    net = col("net_kwh")
    surplus = sum_positive(net)
    is_median_row = F.abs(2 * col("row_no") - col("row_total") - 1) <= 1
    return (
        with_row_numbers(
            nets.select(*PLANT_DAY_KEYS, net), ["trade_date"], [net, "plant"]
        )
        .groupBy("trade_date")
        .agg(
            count_if(net > 0).alias("sellers"),
            count_if(net < 0).alias("buyers"),
            count_if(net == 0).alias("even_plants"),
            surplus.alias("surplus_kwh"),
            sum_negative_abs(net).alias("deficit_kwh"),
            avg(when(is_median_row, net)).alias("median_net_kwh"),
            try_divide(total(net * net, where=net > 0), surplus * surplus).alias(
                "seller_concentration"
            ),
        )
    )


def top_daily_trades(
    nets: DataFrame, day_prices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's largest purchases and sales, with their share of that side's total amount.

    Plants are ranked by absolute net position, with ties broken by plant code. Days without a
    price have no trades.
    """
    side_keys = ["trade_date", "operation"]
    amount = value_in_mmcop(col("net_kwh"), col("price"))
    trades = checkpoint(
        broadcast_join_on_date(nets, day_prices, "inner")
        .where(amount != 0)
        .select(
            *PLANT_DAY_KEYS,
            "net_kwh",
            amount.alias("amount_mmcop"),
            operation_label(amount).alias("operation"),
        )
    )
    side_totals = trades.groupBy(side_keys).agg(
        F.sum("amount_mmcop").alias("side_mmcop")
    )
    top_trades = top_n_per_group(
        trades, side_keys, [F.abs("net_kwh").desc(), "plant"], top_n
    )
    return top_trades.join(side_totals, side_keys).select(
        *side_keys,
        "place",
        "plant",
        "net_kwh",
        "amount_mmcop",
        (col("amount_mmcop") / col("side_mmcop")).alias("amount_share"),
    )


def plant_utilisation(nets: DataFrame) -> DataFrame:
    """Compute each plant's monthly utilisation (commitment / capacity) and its rank in the fleet.

    Ties share a rank. Utilisation and rank are null for plants without positive capacity.
    """
    capacity = col("capacity_kwh")
    commitment = col("commitment_kwh")
    monthly_stats = (
        nets.groupBy("plant", start_of_month(col("trade_date")).alias("trade_month"))
        .agg(
            count("*").cast("int").alias("day_count"),
            count_if(commitment > capacity).cast("int").alias("overcommitted_days"),
            F.sum(capacity).alias("capacity_kwh"),
            F.sum(commitment).alias("commitment_kwh"),
        )
        .withColumn("utilisation", when(capacity > 0, commitment / capacity))
    )
    return rank_descending(
        checkpoint(monthly_stats), ["trade_month"], "utilisation", "fleet_rank"
    )


def match_surplus_to_deficit(nets: DataFrame) -> DataFrame:
    """Greedily match each day's sellers to its buyers, largest first, until one side is exhausted.

    A running total per side assigns each order an interval of cumulative energy, and a trade is
    the overlap of a seller's and a buyer's intervals. Every overlap ends where one of its two
    intervals ends, so it is enough to find the opposite-side interval containing each end point.
    """
    day_keys = ["trade_date"]
    net, is_seller = col("net_kwh"), col("sells")
    orders = nets.where(net != 0).select(
        *PLANT_DAY_KEYS, (net > 0).alias("sells"), F.abs(net).alias("size")
    )
    running_totals = with_running_totals(
        orders,
        [*day_keys, "sells"],
        [desc("size"), "plant"],
        turn=lit(1),
        energy=col("size"),
    )
    interval_cols = [
        col("turn_through").alias("turn"),
        col("energy_through").alias("end"),
    ]
    intervals = checkpoint(running_totals.select(*orders.columns, *interval_cols))

    # An end point's overall rank minus its rank on its own side counts the counterparties already
    # filled. Adding 1 gives the rank of the current counterparty, which is used as a join key.
    end_points = with_row_numbers(
        intervals, day_keys, ["end", is_seller, "turn"]
    ).withColumn("turn", col("row_no") - col("turn") + 1)
    counterparties = intervals.select(
        *day_keys,
        (~is_seller).alias("sells"),
        "turn",
        struct("plant", "size", "end").alias("partner"),
    )
    counterparty = col("partner")
    overlap = least("size", counterparty["size"] - (counterparty["end"] - col("end")))
    return (
        join_null_safe(end_points, counterparties, [*day_keys, "sells", "turn"])
        .select(
            *day_keys,
            when(is_seller, col("plant"))
            .otherwise(counterparty["plant"])
            .alias("seller"),
            when(is_seller, counterparty["plant"])
            .otherwise(col("plant"))
            .alias("buyer"),
            overlap.alias("kwh"),
        )
        .where(col("kwh") > KWH_TOLERANCE)
    )
