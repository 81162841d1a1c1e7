"""Data lineage from report figures back to their source deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gridposition.functions.quantities import total
from gridposition.market import CAPACITY, COMMITMENTS, PRICES, SPOT_PRICE, PriceSeries
from gridposition.operators.groups import join_null_safe
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.prices import is_midnight, filter_price_series
from gridposition.storage.scratch import checkpoint_to_parquet


def trace_report_sources(
    capacity: DataFrame,
    commitments: DataFrame,
    prices: DataFrame,
    series: PriceSeries = SPOT_PRICE,
) -> DataFrame:
    """Return the count and range of contributing rows per reported plant-day, feed and delivery.

    The inputs are decoded deliveries. Filter the result by plant and day to investigate a disputed
    figure, or by ``feed`` and ``source_id`` to find everything affected by a bad delivery.
    """
    null_kwh = lit(None).cast("double")
    midnight_prices = filter_price_series(prices, series).where(is_midnight())
    capacity_sources = checkpoint_to_parquet(
        _aggregate_by_delivery(
            filter_with_plant_and_date(capacity), CAPACITY, PLANT_DAY_KEYS, total("kwh")
        ),
        "sheet-days",
    )
    commitment_sources = _aggregate_by_delivery(
        filter_with_plant_and_date(commitments),
        COMMITMENTS,
        PLANT_DAY_KEYS,
        total("kwh"),
    )
    price_sources = _aggregate_by_delivery(
        midnight_prices, PRICES, ["trade_date"], null_kwh
    )
    reported_plant_days = capacity_sources.select(PLANT_DAY_KEYS).distinct()
    return capacity_sources.unionByName(
        join_null_safe(commitment_sources, reported_plant_days, PLANT_DAY_KEYS)
    ).unionByName(join_null_safe(reported_plant_days, price_sources, ["trade_date"]))


def _aggregate_by_delivery(
    df: DataFrame, feed: str, keys: list[str], kwh_expr: Column
) -> DataFrame:
    source_id_col, row_number_col = (
        ("workbook_id", "sheet_row")
        if feed == CAPACITY
        else ("response_id", "record_no")
    )
    return df.groupBy(
        *keys,
        lit(feed).alias("feed"),
        col(source_id_col).alias("source_id"),
        col("received_at").alias("arrived_at"),
    ).agg(
        count("*").alias("row_count"),
        F.min(row_number_col).alias("first_row"),
        F.max(row_number_col).alias("last_row"),
        kwh_expr.alias("kwh"),
    )
