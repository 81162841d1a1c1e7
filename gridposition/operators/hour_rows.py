"""Wide format for readings, with one column per hour so that keys are shuffled once per day.

An *hour row* has a ``start`` within the first hour of a day, and one column for that time and for
each of the 23 whole hours after it. Readings at other offsets past the hour get a separate row, so
timestamps are preserved exactly. An hour column is null if there is no reading, and NaN if the
reading has no value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    nanvl,
    posexplode_outer,
)

from gridposition.functions.hourly import HOURS
from gridposition.functions.quantities import nan_to_null, or_zero

HOUR_COLUMNS = [f"hour_{hour}" for hour in HOURS]


def _hours_interval(hours_col: str) -> Column:
    return col(hours_col) * expr("INTERVAL 1 HOUR")


def pack_hours(
    readings: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Pivot readings to hour rows per ``keys``, with the max kWh per timestamp and any ``measures``."""
    max_kwh_exprs = (
        expr(f"max(kwh) FILTER (WHERE hour = {hour}) AS {HOUR_COLUMNS[hour]}")
        for hour in HOURS
    )
    hour_exprs = (
        expr(
            f"if((hours & {1 << hour}) = 0, NULL, coalesce({column}, double('NaN'))) AS {column}"
        )
        for hour, column in enumerate(HOUR_COLUMNS)
    )
    return (
        readings.withColumn("hour", F.hour("ts"))
        .groupBy(*keys, (col("ts") - _hours_interval("hour")).alias("start"))
        .agg(
            *max_kwh_exprs,
            expr("bit_or(shiftleft(1, hour)) AS hours"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*keys, "start", *hour_exprs, *measures)
    )


def unpack_hours(hour_rows: DataFrame, **per_hour: Sequence[Column]) -> DataFrame:
    """Unpivot hour rows to one row per reading, with ``ts`` and ``kwh``.

    Each keyword takes one expression per hour and adds a column with the matching hour's value.
    """
    passthrough_cols = [
        name for name in hour_rows.columns if name not in (*HOUR_COLUMNS, "start")
    ]
    hourly_arrays = (
        array(*values).alias(name)
        for name, values in {"cells": HOUR_COLUMNS, **per_hour}.items()
    )
    return (
        hour_rows.select(*passthrough_cols, "start", *hourly_arrays)
        .select(
            *passthrough_cols,
            "start",
            *per_hour,
            posexplode_outer("cells").alias("hour", "kwh"),
        )
        .where(isnotnull("kwh"))
        .select(
            *passthrough_cols,
            (col("start") + _hours_interval("hour")).alias("ts"),
            nan_to_null(col("kwh")).alias("kwh"),
            *(col(name)[col("hour")].alias(name) for name in per_hour),
        )
    )


def sum_hour_columns() -> Column:
    """Return the total kWh of an hour row, treating null and NaN as 0."""
    return sum(nanvl(or_zero(column), lit(0.0)) for column in HOUR_COLUMNS)
