"""Positions, settlement statements and risk metrics per trader. Amounts are never rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    max_by,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from gridposition.functions.money import value_in_mmcop, operation_label
from gridposition.functions.quantities import (
    safe_corr,
    or_zero,
    total,
    sum_positive,
    sum_negative_abs,
)
from gridposition.functions.times import start_of_month
from gridposition.operators.calendar import day_window, with_day_number
from gridposition.operators.components import connected_components
from gridposition.operators.groups import join_null_safe, with_running_totals
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.portfolios import (
    get_trader_plants,
    join_traders,
    get_trader_ids,
)
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import broadcast_join_on_date
from gridposition.storage.scratch import checkpoint

_TRADER_DAY_KEY = ["trader_id", "trade_date"]


def _join_nets_to_portfolios(nets: DataFrame, portfolios: DataFrame) -> DataFrame:
    return join_traders(nets.select(*PLANT_DAY_KEYS, "net_kwh"), portfolios)


def _aggregate_trader_nets(nets: DataFrame, portfolios: DataFrame) -> DataFrame:
    portfolio_nets = _join_nets_to_portfolios(nets, portfolios)
    return portfolio_nets.groupBy(_TRADER_DAY_KEY).agg(
        F.sum("net_kwh").alias("net_kwh")
    )


def trader_daily_netting(
    nets: DataFrame, day_prices: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Net each portfolio's daily surpluses against its deficits and value the residual trade.

    ``offset_kwh`` is the energy netted internally instead of being traded on the market. The
    amount and operation are null on days without a price.
    """
    daily_totals = (
        _join_nets_to_portfolios(nets, portfolios)
        .groupBy(_TRADER_DAY_KEY)
        .agg(
            count("*").alias("plants"),
            sum_positive(col("net_kwh")).alias("surplus_kwh"),
            sum_negative_abs(col("net_kwh")).alias("deficit_kwh"),
        )
    )
    surplus = col("surplus_kwh")
    deficit = col("deficit_kwh")
    amount = value_in_mmcop(surplus - deficit, col("price"))
    return broadcast_join_on_date(daily_totals, day_prices).select(
        *_TRADER_DAY_KEY,
        "plants",
        surplus,
        deficit,
        least(surplus, deficit).alias("offset_kwh"),
        (surplus - deficit).alias("net_kwh"),
        amount.alias("amount_mmcop"),
        operation_label(amount).alias("operation"),
    )


def monthly_settlement(
    nets: DataFrame, day_prices: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Aggregate purchases and sales by trader, month and plant, with month and trader subtotals.

    ``grain`` identifies the aggregation level: plant, month or trader. Unpriced days are included
    in the energy totals but not in the monetary amounts.
    """
    net = col("net_kwh")
    amount = value_in_mmcop(net, col("price"))
    measures = {
        "plant_days": count("*"),
        "unpriced_days": count_if(isnull("price")),
        "sold_kwh": sum_positive(net),
        "bought_kwh": sum_negative_abs(net),
        "income_mmcop": sum_positive(amount),
        "cost_mmcop": sum_negative_abs(amount),
    }
    plant_months = (
        broadcast_join_on_date(nets, day_prices)
        .groupBy("plant", start_of_month(col("trade_date")).alias("trade_month"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    keys = ["trader_id", "trade_month", "plant"]
    grain = (
        when(grouping("trade_month") == 1, "trader")
        .when(grouping("plant") == 1, "month")
        .otherwise("plant")
    )
    return (
        join_traders(plant_months, portfolios)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("trader_id", "grain", "trade_month", "plant", *measures)
    )


def trader_value_at_risk(
    nets: DataFrame,
    day_prices: DataFrame,
    portfolios: DataFrame,
    lookback_days: int = 365,
    confidence_percent: int = 95,
) -> DataFrame:
    """Compute historical value at risk and expected shortfall for each trader's daily position.

    Loss is linear in the price change, so all short positions rank the changes in the same order
    and all long positions in reverse. Changes are therefore sorted once per day, not per trader.
    """
    scenarios = _build_price_scenarios(day_prices, lookback_days, confidence_percent)
    net = col("net_kwh")
    adverse_tail = when(net < 0, col("rise")).otherwise(col("fall"))
    return broadcast_join_on_date(
        _aggregate_trader_nets(nets, portfolios), scenarios
    ).select(
        *_TRADER_DAY_KEY,
        net,
        or_zero("moves").alias("moves"),
        (value_in_mmcop(-net, adverse_tail["threshold"]) + 0.0).alias("var_mmcop"),
        (value_in_mmcop(-net, adverse_tail["tail_mean"]) + 0.0).alias(
            "tail_loss_mmcop"
        ),
    )


def _build_price_scenarios(
    day_prices: DataFrame, lookback_days: int, confidence_percent: int
) -> DataFrame:
    """Return each day's count of prior price ``moves`` and their ``rise`` and ``fall`` tails."""
    previous_prices = day_prices.select(
        date_add("trade_date", 1).alias("trade_date"), col("price").alias("previous")
    )
    day_offset = explode(sequence(lit(1), lit(lookback_days))).alias("ahead")
    history = (
        day_prices.join(previous_prices, "trade_date")
        .select(
            "trade_date", (col("price") - col("previous")).alias("move"), day_offset
        )
        .groupBy(date_add("trade_date", "ahead").alias("trade_date"))
        .agg(collect_list("move").alias("history"))
    )
    move_count = size("history")
    percentile_rank = floor((move_count * confidence_percent + 99) / 100).cast("int")

    def summarize_tail(ascending: bool) -> Column:
        tail = F.slice(sort_array("history", ascending), percentile_rank, move_count)
        mean = aggregate(tail, lit(0.0), lambda acc, move: acc + move) / size(tail)
        return struct(tail[0].alias("threshold"), mean.alias("tail_mean"))

    return history.select(
        "trade_date",
        move_count.alias("moves"),
        summarize_tail(True).alias("rise"),
        summarize_tail(False).alias("fall"),
    )


def trader_cash_drawdown(
    nets: DataFrame, day_prices: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute the final value, minimum and maximum drawdown of each trader's cumulative P&L.

    P&L starts at zero. The maximum drawdown is the cash needed to cover the largest
    peak-to-trough loss.
    """
    cumulative_window = day_window("trader_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    zero = lit(0.0)
    return (
        with_day_number(
            broadcast_join_on_date(
                _aggregate_trader_nets(nets, portfolios), day_prices, "inner"
            )
        )
        .withColumn(
            "result",
            F.sum(value_in_mmcop(col("net_kwh"), col("price"))).over(cumulative_window),
        )
        .withColumn("peak", greatest(F.max("result").over(cumulative_window), zero))
        .groupBy("trader_id")
        .agg(
            count("*").alias("day_count"),
            max_by("result", "day_no").alias("total_mmcop"),
            least(F.min("result"), zero).alias("lowest_mmcop"),
            F.max(col("peak") - col("result")).alias("max_drawdown_mmcop"),
        )
    )


def identify_pivotal_traders(balances: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Flag traders whose plants are required to meet the fleet's commitments on each day.

    The ``residual_supply_index`` is the capacity of all other plants divided by total fleet
    commitments. Below 1 the trader is pivotal: the market cannot clear without it, so it can set
    the price. ``balances`` contains every plant-day from either feed; a missing feed counts as 0.
    """
    balances = checkpoint(balances.fillna(0, ["capacity_kwh", "commitment_kwh"]))
    fleet_totals = balances.groupBy("trade_date").agg(
        F.sum("capacity_kwh").alias("supply"), F.sum("commitment_kwh").alias("demand")
    )
    trader_totals = (
        join_traders(balances.select(*PLANT_DAY_KEYS, "capacity_kwh"), portfolios)
        .groupBy(_TRADER_DAY_KEY)
        .agg(F.sum("capacity_kwh").alias("capacity_kwh"))
    )
    trader_capacity = col("capacity_kwh")
    supply = col("supply")
    demand = col("demand")
    residual_supply_index = when(demand > 0, (supply - trader_capacity) / demand)
    return broadcast_join_on_date(trader_totals, fleet_totals).select(
        *_TRADER_DAY_KEY,
        trader_capacity,
        when(supply > 0, trader_capacity / supply).alias("capacity_share"),
        residual_supply_index.alias("residual_supply_index"),
        (residual_supply_index < 1).alias("is_pivotal"),
    )


def allocate_surplus_fairly(nets: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Allocate each portfolio's daily surplus to its short plants using max-min fairness.

    Deficits are sorted in ascending order and each yields a candidate cap: the surplus remaining
    after the smaller deficits, divided evenly among this and the larger ones. The highest candidate
    becomes the common cap, which either exhausts the surplus exactly or covers every deficit.
    """
    net = col("net_kwh")
    deficit = col("deficit_kwh")
    is_short = (net < 0).cast("int")
    portfolio_nets = _join_nets_to_portfolios(nets, portfolios).withColumn(
        "deficit_kwh", greatest(-net, lit(0.0))
    )
    running_totals = with_running_totals(
        portfolio_nets,
        _TRADER_DAY_KEY,
        [deficit, "plant"],
        pool=greatest(net, lit(0.0)),
        need=deficit,
        short=is_short,
    )
    remaining_surplus = col("pool_total") - (col("need_through") - deficit)
    remaining_plant_count = col("short_total") - col("short_through") + 1
    short_plants = checkpoint(
        running_totals.where(net < 0).select(
            *_TRADER_DAY_KEY,
            "plant",
            deficit,
            col("pool_total").alias("pool_kwh"),
            (remaining_surplus / remaining_plant_count).alias("proposal"),
        )
    )
    allocation_caps = short_plants.groupBy(_TRADER_DAY_KEY).agg(
        F.max("proposal").alias("ceiling")
    )
    return join_null_safe(short_plants, allocation_caps, _TRADER_DAY_KEY).select(
        *_TRADER_DAY_KEY,
        "plant",
        deficit,
        "pool_kwh",
        least(deficit, "ceiling").alias("covered_kwh"),
    )


def linked_trader_groups(commitments: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Group traders into connected components linked by shared plants, counting each plant once.

    Each of a plant's traders is linked only to the one with the lowest ID rather than pairwise, so
    the number of edges never exceeds the number of trader-plant pairs.
    """
    trader_plants = get_trader_plants(portfolios)
    primary_traders = trader_plants.groupBy("plant").agg(
        F.min("trader_id").alias("holder")
    )
    edges = join_null_safe(trader_plants, primary_traders, ["plant"]).select(
        "trader_id", "holder"
    )
    components = connected_components(edges)

    plant_commitments = (
        filter_with_plant_and_date(commitments)
        .groupBy("plant")
        .agg(F.sum("kwh").alias("kwh"))
    )
    trader_totals = (
        primary_traders.join(plant_commitments, "plant", "left")
        .groupBy(col("holder").alias("trader_id"))
        .agg(count("*").alias("plants"), F.sum("kwh").alias("kwh"))
    )
    members = checkpoint(
        get_trader_ids(portfolios)
        .join(trader_totals, "trader_id", "left")
        .join(components.withColumnRenamed("node", "trader_id"), "trader_id", "left")
        .select(
            "trader_id",
            coalesce("root", "trader_id").alias("group_id"),
            "plants",
            "kwh",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_traders"),
        total("plants").alias("group_plants"),
        total("kwh").alias("group_commitment_kwh"),
    )
    return join_null_safe(
        members.select("trader_id", "group_id"), group_totals, ["group_id"]
    )


def compute_portfolio_offsets(
    nets: DataFrame, portfolios: DataFrame, min_days: int = 14
) -> DataFrame:
    """Measure whether each plant's position correlates with or offsets the rest of its portfolio.

    Each plant is compared with the total net position of the trader's other plants, on days when at
    least one of them has data. Unlike a pairwise matrix, this scales linearly with portfolio size.
    """
    portfolio_nets = checkpoint(_join_nets_to_portfolios(nets, portfolios))
    daily_totals = portfolio_nets.groupBy(_TRADER_DAY_KEY).agg(
        F.sum("net_kwh").alias("portfolio_kwh"), count("*").alias("plants")
    )
    plant_net = col("net_kwh")
    others_net = col("rest_kwh")
    return (
        join_null_safe(
            portfolio_nets, daily_totals.where(col("plants") > 1), _TRADER_DAY_KEY
        )
        .withColumn("rest_kwh", F.round(col("portfolio_kwh") - plant_net, 3))
        .groupBy("trader_id", "plant")
        .agg(
            count("*").alias("common_days"),
            safe_corr(plant_net, others_net).alias("correlation"),
            count_if((plant_net < 0) & (others_net < 0)).alias("both_short_days"),
            count_if(signum(plant_net) * signum(others_net) < 0).alias("offset_days"),
        )
        .where(col("common_days") >= min_days)
    )
