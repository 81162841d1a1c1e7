"""Validate the landed feeds and split them into clean tables and a quarantine table.

The report itself reads the unvalidated feeds. This job is for consumers that need complete,
typed rows, and for reporting data quality issues back to the sender.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from gridposition.market import CAPACITY, COMMITMENTS, PRICES
from gridposition.operators.position import union_feeds
from gridposition.storage.tables import Table


def validate_feeds(
    capacity: DataFrame, commitments: DataFrame, prices: DataFrame, output: str
) -> DataFrame:
    """Write valid rows to ``clean_<feed>`` and invalid rows to ``quarantine``; return the latter.

    A quarantined row keeps its raw code and timestamp text and lists every failed check in
    ``reasons``. Rows are not trimmed, repaired or deduplicated.
    """
    spark = capacity.sparkSession
    feeds = {
        CAPACITY: _split_valid_invalid(
            capacity, _reading_checks(), "plant", "unit", "kwh"
        ),
        COMMITMENTS: _split_valid_invalid(
            commitments, _reading_checks(), "plant", "unit", "kwh"
        ),
        PRICES: _split_valid_invalid(
            prices, _price_checks(), "price_variable", "price_version", "price"
        ),
    }
    quarantine = {}
    for feed, (valid_df, invalid_df) in feeds.items():
        Table(spark, f"{output}/clean_{feed}").replace(valid_df)
        quarantine[feed] = invalid_df
    return Table(spark, f"{output}/quarantine").replace(union_feeds(**quarantine))


def _is_blank(col_name: str) -> Column:
    return col(col_name).isNull() | (col(col_name) == "")


def _time_checks() -> dict[str, Column]:
    return {
        "no_time": _is_blank("time_text"),
        "bad_time": ~_is_blank("time_text") & col("ts").isNull(),
    }


def _reading_checks() -> dict[str, Column]:
    return {
        "no_code": _is_blank("plant"),
        **_time_checks(),
        "no_value": col("kwh").isNull(),
        "negative_kwh": col("kwh") < 0,
    }


def _price_checks() -> dict[str, Column]:
    return {
        "no_code": _is_blank("price_variable"),
        "no_version": _is_blank("price_version"),
        **_time_checks(),
        "no_value": col("price").isNull(),
    }


def _split_valid_invalid(
    df: DataFrame,
    checks: dict[str, Column],
    code_col: str,
    detail_col: str,
    value_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid and invalid rows, projecting the latter to the quarantine schema."""
    is_invalid = reduce(or_, checks.values())
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in checks.items())
    )
    valid_df = df.where(~is_invalid).select(
        code_col, detail_col, "ts", value_col, "received_at"
    )
    invalid_df = df.where(is_invalid).select(
        col(code_col).alias("code"),
        "time_text",
        col(value_col).alias("quantity"),
        "received_at",
        reasons.alias("reasons"),
    )
    return valid_df, invalid_df
