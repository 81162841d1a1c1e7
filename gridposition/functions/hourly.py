"""Helpers for arrays of 24 hourly values, which let hourly logic shuffle only one row per day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)

HOURS = range(24)


def sum_by_hour(hour_col: str, value_col: str) -> Column:
    """Sum ``value_col`` by ``hour_col`` into a 24-element array; hours with no value are null."""
    return array(
        *(
            expr(f"sum({value_col}) FILTER (WHERE {hour_col} = {hour})")
            for hour in HOURS
        )
    )


def aggregate_hourly_arrays(agg_func: str, array_col: str) -> Column:
    """Aggregate 24-element arrays element-wise with a SQL function such as ``sum``."""
    return array(*(expr(f"{agg_func}({array_col}[{hour}])") for hour in HOURS))


def array_sum(values: Column | str) -> Column:
    """Sum the non-null elements of an array."""
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def array_fractions(array_col: str, total_col: str) -> Column:
    """Divide each array element by ``total_col``; null elements become 0."""
    return transform(
        array_col, lambda value: coalesce(value / col(total_col), lit(0.0))
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two hourly arrays."""
    return sqrt(array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
