"""Column expressions for energy valuation, monetary rounding and buy/sell labels."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from gridposition.market import BUY, SELL

_PESOS_PER_MMCOP = 1_000_000


def value_in_mmcop(kwh: Column, price: Column) -> Column:
    """Return the value of ``kwh`` in millions of pesos, given a price in pesos per kWh."""
    return kwh * price / _PESOS_PER_MMCOP


def round_two_decimals(value: Column) -> Column:
    """Round half to even in binary floating point, to match the report's consumers.

    ``round`` and ``bround`` use the decimal representation and give different results for values
    such as 1.015. Adding zero normalises -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def operation_label(amount: Column, unknown: str | None = None) -> Column:
    """Label negative amounts as buy, non-negative amounts as sell, and nulls as ``unknown``."""
    return when(amount < 0, BUY).when(amount >= 0, SELL).otherwise(unknown)
