"""Trader portfolios. Duplicate rows count once; a shared plant counts in full for each trader."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridposition.operators.groups import join_null_safe


def get_trader_ids(portfolios: DataFrame) -> DataFrame:
    """Return each distinct ``trader_id``, including traders with no valid plant code."""
    return portfolios.select("trader_id").distinct()


def get_trader_plants(portfolios: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``trader_id`` and non-null ``plant``."""
    return (
        portfolios.where(col("plant").isNotNull())
        .select("trader_id", "plant")
        .distinct()
    )


def join_traders(df: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Join on ``plant`` to add ``trader_id``, repeating each row per trader that lists the plant."""
    return join_null_safe(df, get_trader_plants(portfolios), ["plant"])
