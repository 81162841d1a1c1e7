"""The buy/sell report: each daily position valued at the spot price and labelled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from gridposition.functions.money import (
    value_in_mmcop,
    operation_label,
    round_two_decimals,
)
from gridposition.market import PORTFOLIO, SELL, SPOT_PRICE, PriceSeries
from gridposition.operators.normalize import drop_null_rows
from gridposition.operators.position import daily_nets, daily_position, filter_portfolio
from gridposition.operators.prices import filter_price_series, join_prices

REPORT_COLUMNS = [
    "plant",
    "trade_date",
    "capacity_kwh",
    "commitment_kwh",
    "net_kwh",
    "price",
    "amount_mmcop",
    "operation",
]
REPORT_ORDER = ["plant", "trade_date", "price", "amount_mmcop", "operation"]


def value_position(priced: DataFrame) -> DataFrame:
    """Add ``amount_mmcop``, the unrounded value of the net energy."""
    return priced.withColumn(
        "amount_mmcop", value_in_mmcop(col("net_kwh"), col("price"))
    )


def label_operation(valued: DataFrame, unknown_label: str | None = SELL) -> DataFrame:
    """Add ``operation`` based on the amount's sign, so a negative price reverses the label."""
    return valued.withColumn(
        "operation", operation_label(col("amount_mmcop"), unknown_label)
    )


def round_money(valued: DataFrame) -> DataFrame:
    """Round price and amount to two decimals; energy is never rounded."""
    return valued.withColumns(
        {name: round_two_decimals(col(name)) for name in ("price", "amount_mmcop")}
    )


def build_priced_report(
    position: DataFrame, prices: DataFrame, unknown_label: str | None = SELL
) -> DataFrame:
    """Build the report from a position and one price series, rounding after valuing and labelling."""
    return (
        join_prices(position, prices)
        .transform(value_position)
        .transform(label_operation, unknown_label)
        .transform(round_money)
        .select(REPORT_COLUMNS)
    )


def trade_report(
    capacity: DataFrame,
    commitments: DataFrame,
    prices: DataFrame,
    plants: Sequence[str] | None = PORTFOLIO,
    series: PriceSeries = SPOT_PRICE,
    drop_nulls: bool = False,
    unknown_label: str | None = SELL,
) -> DataFrame:
    """Report each plant's daily surplus or deficit, its value, and whether to buy or sell.

    Args:
        plants: The plant codes to report on, or ``None`` for all plants.
        series: The price series used for valuation.
        drop_nulls: Exclude incomplete rows and days without commitments.
        unknown_label: The operation to use when the amount is null; ``None`` leaves it null.
    """
    capacity, commitments = (
        filter_portfolio(df, plants) for df in (capacity, commitments)
    )
    prices = filter_price_series(prices, series)
    if not drop_nulls:
        return build_priced_report(
            daily_position(capacity, commitments), prices, unknown_label
        )
    net_positions = daily_nets(drop_null_rows(capacity), drop_null_rows(commitments))
    return build_priced_report(net_positions, drop_null_rows(prices), unknown_label)


def order_report(report: DataFrame) -> DataFrame:
    """Sort by plant, day and then price, with nulls first."""
    return report.orderBy(REPORT_ORDER)


def preview_report(report: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the sorted report, with a 1-based ``row_no``."""
    non_sort_cols = [name for name in REPORT_COLUMNS if name not in REPORT_ORDER]
    sorted_rows = sort_array(collect_list(struct(*REPORT_ORDER, *non_sort_cols)))
    return (
        order_report(report)
        .limit(num_rows)
        .select(posexplode(sorted_rows).alias("index", "row"))
        .select(
            (col("index") + 1).alias("row_no"),
            *(f"row.{name}" for name in REPORT_COLUMNS),
        )
    )
