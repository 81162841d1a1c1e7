"""Column expressions for energy quantities, where both null and NaN mean a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnan,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from gridposition.market import KWH_TOLERANCE

# An optional minus sign, digits, and an optional fractional part.
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in sums."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double; null for exponents, padding or non-numeric text."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def differs(left: Column, right: Column) -> Column:
    """Check whether two energy values differ by more than ``KWH_TOLERANCE``, or either is null."""
    return coalesce(F.abs(left - right) > KWH_TOLERANCE, lit(True))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``; return 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return or_zero(F.sum(value if where is None else when(where, value)))


def sum_positive(value: Column) -> Column:
    """Sum the positive values."""
    return total(value, where=value > 0)


def sum_negative_abs(value: Column) -> Column:
    """Sum the magnitudes of the negative values."""
    return total(-value, where=value < 0)


def is_constant(value: Column) -> Column:
    """Check whether a group has one distinct value; unlike a zero-variance test, this is exact."""
    return F.min(value) == F.max(value)


def safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant input, on which ``corr`` fails."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(~is_constant(x) & ~is_constant(y), nan_to_null(correlation))
