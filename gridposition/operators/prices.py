"""Select prices and join them to positions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from gridposition.functions.times import time_of_day
from gridposition.market import PRICE_VERSIONS, SPOT_PRICE, PriceSeries
from gridposition.operators.normalize import day_to_midnight
from gridposition.operators.revisions import latest_values

_SERIES_KEYS = ["price_variable", "price_version"]


def filter_price_series(
    prices: DataFrame, series: PriceSeries = SPOT_PRICE
) -> DataFrame:
    """Filter to one price variable and version, with no fallback to another series."""
    return prices.where(
        (col("price_variable") == series.variable)
        & (col("price_version") == series.version)
    )


def project_price_columns(prices: DataFrame) -> DataFrame:
    """Select the price columns needed for valuation."""
    return prices.select("ts", "price")


def join_prices(position: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join ``price``, giving one row per price timestamped at the day's midnight, or a null.

    The number of duplicate prices is unbounded, so Spark broadcasts them only if they are small
    enough, and otherwise splits the skewed days of a shuffle join.
    """
    return (
        day_to_midnight(position)
        .join(project_price_columns(prices), "ts", "left")
        .drop("ts")
    )


def is_midnight() -> Column:
    """Check whether ``ts`` is at midnight, as required for a daily price."""
    return time_of_day(col("ts")) == lit(timedelta(0))


def filter_valid_quotes(
    prices: DataFrame, variable: str = SPOT_PRICE.variable
) -> DataFrame:
    """Keep the quotes for ``variable`` that have a midnight timestamp and a non-null price."""
    return prices.where(
        (col("price_variable") == variable) & is_midnight() & col("price").isNotNull()
    )


def latest_quote(version: str) -> Column:
    """Return ``received_at`` and ``price`` of the latest ``version`` quote; highest price on ties."""
    return F.max(when(col("price_version") == version, struct("received_at", "price")))


def _deduplicate_quotes(prices: DataFrame, series: PriceSeries) -> DataFrame:
    valid_quotes = filter_valid_quotes(
        filter_price_series(prices, series), series.variable
    )
    return latest_values(valid_quotes, [*_SERIES_KEYS, "trade_date"], "price")


def day_prices(prices: DataFrame, series: PriceSeries = SPOT_PRICE) -> DataFrame:
    """Return the latest ``price`` for each ``trade_date``, after all corrections."""
    return _deduplicate_quotes(prices, series).select("trade_date", "price")


def forward_fill_prices(
    prices: DataFrame, series: PriceSeries = SPOT_PRICE
) -> DataFrame:
    """Forward-fill ``price`` for every ``day`` from the first priced date to the last.

    ``price_date`` is the date the price was quoted for. A series has one row per day, so both the
    window sort and the result size are bounded by the calendar.
    """
    next_price_date = lead("trade_date").over(
        Window.partitionBy(_SERIES_KEYS).orderBy("trade_date")
    )
    effective_end_date = coalesce(date_sub("following", 1), "trade_date")
    return (
        _deduplicate_quotes(prices, series)
        .withColumn("following", next_price_date)
        .select(
            explode(sequence("trade_date", effective_end_date)).alias("day"),
            col("trade_date").alias("price_date"),
            "price",
        )
    )


def pivot_prices_by_version(
    prices: DataFrame, variable: str = SPOT_PRICE.variable
) -> DataFrame:
    """Pivot to one row per ``trade_date`` and one column per version with its latest price or null."""
    return (
        filter_valid_quotes(prices, variable)
        .groupBy("trade_date")
        .agg(
            *(
                latest_quote(version)["price"].alias(version)
                for version in PRICE_VERSIONS
            )
        )
    )


def broadcast_join_on_date(
    df: DataFrame, daily_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``daily_df`` on ``trade_date``. With one row per day, it is small enough to broadcast."""
    return df.join(broadcast(daily_df), "trade_date", how)
