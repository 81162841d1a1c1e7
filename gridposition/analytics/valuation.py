"""Valuation of net positions at prices other than the report's. Amounts are never rounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    least,
    struct,
    when,
)

from gridposition.functions.money import value_in_mmcop, operation_label
from gridposition.functions.times import start_of_month
from gridposition.market import PRICE_VERSIONS, SPOT_PRICE, PriceSeries
from gridposition.operators.calendar import lag_days, with_day_number
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import (
    pivot_prices_by_version,
    broadcast_join_on_date,
    forward_fill_prices,
)

# Price versions in descending order of priority.
_PRICE_VERSION_PRIORITY = ("TXR", "TXF", "TX2", "TX1")


def value_at_best_version(nets: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each net position at the highest-priority price version published for its day.

    The settlement price arrives days later, so the report has no amounts for the most recent days.
    """
    version = coalesce(
        *(when(isnotnull(name), name) for name in _PRICE_VERSION_PRIORITY)
    )
    best_prices = pivot_prices_by_version(prices).select(
        "trade_date",
        version.alias("price_version"),
        coalesce(*_PRICE_VERSION_PRIORITY).alias("price"),
    )
    amount = value_in_mmcop(col("net_kwh"), col("price"))
    return (
        broadcast_join_on_date(nets, best_prices)
        .select(*PLANT_DAY_KEYS, "net_kwh", "price_version", "price")
        .withColumns({"amount_mmcop": amount, "operation": operation_label(amount)})
    )


def value_at_last_price(
    nets: DataFrame, prices: DataFrame, series: PriceSeries = SPOT_PRICE
) -> DataFrame:
    """Value each net position at the latest price as of its day, and include that price's age.

    Uses an equi-join against forward-filled daily prices to avoid a range join. For days after the
    last price, the join key is clamped to the last priced date.
    """
    filled_prices = forward_fill_prices(prices, series)
    last_price_date = filled_prices.select(F.max("day")).scalar()
    return (
        nets.withColumn("day", least("trade_date", last_price_date))
        .join(broadcast(filled_prices), "day", "left")
        .select(
            *PLANT_DAY_KEYS,
            "net_kwh",
            "price_date",
            "price",
            datediff("trade_date", "price_date").alias("price_age_days"),
            value_in_mmcop(col("net_kwh"), col("price")).alias("amount_mmcop"),
        )
    )


def price_version_revaluation(nets: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each plant-month at all four price versions, using only days that have all four.

    ``adjustment_mmcop`` is the amount at the final price version minus the reported amount.
    """
    net = col("net_kwh")
    return (
        broadcast_join_on_date(nets, pivot_prices_by_version(prices).na.drop(), "inner")
        .groupBy("plant", start_of_month(col("trade_date")).alias("trade_month"))
        .agg(
            count("*").alias("day_count"),
            *(
                F.sum(value_in_mmcop(net, col(version))).alias(
                    f"{version.lower()}_mmcop"
                )
                for version in PRICE_VERSIONS
            ),
            F.sum(value_in_mmcop(net, col("TXF") - col("TXR"))).alias(
                "adjustment_mmcop"
            ),
        )
    )


def amount_change_attribution(nets: DataFrame, day_prices: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in each plant's amount into volume and price effects.

    The two effects sum to the total change. A day is included only if both it and the previous
    calendar day have a net position and a price.
    """
    net, price = col("net_kwh"), col("price")
    prev_net = col("previous.net_kwh")
    prev_price = col("previous.price")
    return (
        with_day_number(broadcast_join_on_date(nets, day_prices, "inner"))
        .withColumn("previous", lag_days(struct(net, price), 1, "plant"))
        .where(col("previous").isNotNull())
        .select(
            *PLANT_DAY_KEYS,
            value_in_mmcop(net, price).alias("amount_mmcop"),
            value_in_mmcop(prev_net, prev_price).alias("previous_mmcop"),
            value_in_mmcop(net - prev_net, prev_price).alias("volume_effect_mmcop"),
            value_in_mmcop(net, price - prev_price).alias("price_effect_mmcop"),
        )
    )
