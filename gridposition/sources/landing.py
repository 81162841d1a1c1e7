"""Read the landing zone, which has one ``<table>.parquet`` file or folder per table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridposition.market import CAPACITY, COMMITMENTS, PRICES
from gridposition.operators.normalize import (
    drop_spacer_column,
    harmonize_columns,
    normalize_feed,
)
from gridposition.operators.position import daily_balances, daily_nets
from gridposition.operators.prices import day_prices
from gridposition.operators.time_formats import ISO_TIME_FORMATS, TimeFormats
from gridposition.sources import schemas
from gridposition.sources.schemas import LandedTableSchema


class LandingZone:
    """Lazy views of a landing folder. Each table's schema is validated on first access."""

    def __init__(
        self, spark: SparkSession, folder: str, times: TimeFormats = ISO_TIME_FORMATS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.times = times

    def raw(self, table: LandedTableSchema) -> DataFrame:
        """Read the raw table and validate its schema."""
        return table.check(
            self.spark.read.parquet(f"{self.folder}/{table.name}.parquet")
        )

    def named(self, table: LandedTableSchema) -> DataFrame:
        """Read the table with canonical column names, leaving its values unchanged."""
        return harmonize_columns(
            drop_spacer_column(self.raw(table)), table.common_names
        )

    @cached_property
    def capacity(self) -> DataFrame:
        return self.times.read(
            CAPACITY, normalize_feed(self.named(schemas.CAPACITY_READINGS))
        )

    @cached_property
    def commitments(self) -> DataFrame:
        return self.times.read(
            COMMITMENTS, normalize_feed(self.named(schemas.COMMITMENTS))
        )

    @cached_property
    def prices(self) -> DataFrame:
        return self.times.read(PRICES, normalize_feed(self.named(schemas.SPOT_PRICES)))

    @property
    def feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Capacity, commitments and prices, in the argument order the report expects."""
        return self.capacity, self.commitments, self.prices

    @cached_property
    def portfolios(self) -> DataFrame:
        return self.named(schemas.PORTFOLIOS)

    @cached_property
    def commitment_replies(self) -> DataFrame:
        return self.raw(schemas.COMMITMENT_RESPONSES)

    @cached_property
    def price_replies(self) -> DataFrame:
        return self.raw(schemas.PRICE_RESPONSES)

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.raw(schemas.CAPACITY_WORKBOOKS)

    @cached_property
    def delivery_replies(self) -> DataFrame:
        return self.raw(schemas.DELIVERY_REPLIES)

    @cached_property
    def balances(self) -> DataFrame:
        """Daily capacity and commitments per plant, for days present in either energy feed."""
        return daily_balances(self.capacity, self.commitments)

    @cached_property
    def nets(self) -> DataFrame:
        """Daily net position per plant, for days present in both energy feeds."""
        return daily_nets(self.capacity, self.commitments)

    @cached_property
    def day_prices(self) -> DataFrame:
        """The settled spot price for each day that has one."""
        return day_prices(self.prices)
