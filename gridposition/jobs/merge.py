"""Tables that hold the current value for each key and upsert newly fetched values.

Each merge is one atomic commit, so an interrupted merge changes nothing and is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridposition.operators.hour_rows import unpack_hours
from gridposition.operators.normalize import truncate_to_day
from gridposition.operators.revisions import (
    SLOT_KEYS,
    UNIT_KEYS,
    get_latest_hour_rows,
    latest_values,
    upsert_values,
)
from gridposition.storage.scratch import checkpoint_to_parquet
from gridposition.storage.tables import DailyTable, Table, collect_trade_dates

_PRICE_KEY = ["ts", "price_variable", "price_version"]


class CurrentCommitments:
    """Table of the current committed kWh per plant, unit and hour."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "plant string, unit string, ts timestamp_ntz, kwh double, trade_date date"
        )
        self.table = DailyTable(spark, path, schema)

    def load(self, commitments: DataFrame) -> None:
        """Overwrite the table with the most recently received value for each slot."""
        self.table.replace(self._current(commitments))

    def merge(self, commitments: DataFrame) -> DataFrame:
        """Upsert readings, rewriting only the affected days; return all rows with ``merge_action``."""
        # Readings are counted before deduplication, so checkpoint to decode the responses only once.
        incoming = checkpoint_to_parquet(
            commitments.select(*SLOT_KEYS, "kwh", "received_at"), "arrived-commitments"
        )
        updates = checkpoint_to_parquet(self._current(incoming), "new-commitments")
        days = collect_trade_dates(updates)
        unaffected = self.table.read_days(set(self.table.days()) - set(days))
        existing = self.table.read_days(days)
        merged = upsert_values(
            existing,
            updates,
            [*SLOT_KEYS, "trade_date"],
            "kwh",
            [*UNIT_KEYS, "trade_date"],
        )
        self.table.replace_days(
            merged.select(*SLOT_KEYS, "kwh", "merge_action", "trade_date"), days
        )
        unaffected_with_action = unaffected.withColumn("merge_action", lit("kept"))
        return (
            self.table.read_days(days)
            .unionByName(unaffected_with_action)
            .drop("trade_date")
        )

    @staticmethod
    def _current(commitments: DataFrame) -> DataFrame:
        return truncate_to_day(
            unpack_hours(get_latest_hour_rows(commitments, UNIT_KEYS))
        )


class CurrentPrices:
    """Table of the current price per timestamp, variable and version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "ts timestamp_ntz, price_variable string, price_version string, price double"
        self.table = Table(spark, path, schema)

    def load(self, prices: DataFrame) -> None:
        """Overwrite the table with the most recently received price for each key."""
        self.table.replace(self._current(prices))

    def merge(self, prices: DataFrame) -> DataFrame:
        """Upsert prices; return all rows with ``stored_price`` and ``merge_action``."""
        merged = upsert_values(
            self.table.read(), self._current(prices), _PRICE_KEY, "price"
        )
        return self.table.replace(merged)

    @staticmethod
    def _current(prices: DataFrame) -> DataFrame:
        valid_prices = prices.na.drop(subset=_PRICE_KEY)
        return latest_values(valid_prices, _PRICE_KEY, "price").drop("received_at")
