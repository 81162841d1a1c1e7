"""Estimation of the settled price from the first price version, published days earlier."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from gridposition.functions.money import value_in_mmcop
from gridposition.functions.quantities import finite_or_null
from gridposition.functions.times import time_literal
from gridposition.market import PRICE_VERSIONS, SPOT_PRICE
from gridposition.models.features import weekday_effect, weekday_effects
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import (
    broadcast_join_on_date,
    latest_quote,
    filter_valid_quotes,
)

FIRST_ESTIMATED_DAY = date(2024, 5, 1)


def _get_first_and_settled_prices(prices_df: DataFrame) -> DataFrame:
    first_version_quote = latest_quote(PRICE_VERSIONS[0])
    return (
        filter_valid_quotes(prices_df)
        .groupBy("trade_date")
        .agg(
            first_version_quote["price"].alias("first_price"),
            first_version_quote["received_at"].alias("first_received_at"),
            latest_quote(SPOT_PRICE.version)["price"].alias("settled_price"),
        )
    )


def estimate_settled_amounts(
    position_df: DataFrame, prices_df: DataFrame, start_date: date = FIRST_ESTIMATED_DAY
) -> DataFrame:
    """Value net positions from ``start_date`` onward at the first price plus its typical markup.

    The markup is the per-weekday median over prices received before ``start_date``. To avoid
    look-ahead bias, it is not applied to first prices that were also received before that date.
    """
    cutoff = time_literal(start_date)
    first_price = col("first_price")
    train_df = _get_first_and_settled_prices(
        prices_df.where(col("received_at") < cutoff)
    )
    markup = weekday_effect(
        weekday_effects(
            train_df, finite_or_null(try_divide("settled_price", first_price)) - 1
        )
    )
    estimate = first_price * when(
        col("first_received_at") >= cutoff, 1 + markup
    ).otherwise(1)
    daily_prices_df = (
        _get_first_and_settled_prices(prices_df)
        .where((col("trade_date") >= start_date) & first_price.isNotNull())
        .withColumn("estimated_price", coalesce(finite_or_null(estimate), lit(0.0)))
    )
    return broadcast_join_on_date(position_df, daily_prices_df, "inner").select(
        *PLANT_DAY_KEYS,
        "net_kwh",
        first_price,
        "settled_price",
        "estimated_price",
        value_in_mmcop(col("net_kwh"), col("estimated_price")).alias("estimated_mmcop"),
    )
