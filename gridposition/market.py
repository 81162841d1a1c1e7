"""Energy market constants, domain types and defaults shared by all jobs."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

# Plant codes in the default portfolio.
PORTFOLIO = ("ZPA2", "ZPA3", "ZPA4", "ZPA5", "GVIO", "QUI1", "CHVR")

# Report labels for purchases and sales.
BUY = "Compra"
SELL = "Vender"

# Daily price versions, in order of publication.
PRICE_VERSIONS = ("TX1", "TX2", "TXR", "TXF")

# A day's final price version is published within this many days.
SETTLEMENT_DAYS = 10

# Input feed names.
CAPACITY = "capacity"
COMMITMENTS = "commitments"
PRICES = "prices"

# Energy differences up to this size are treated as floating-point noise.
KWH_TOLERANCE = 0.001


@dataclass(frozen=True)
class PriceSeries:
    """A variable and version in the price feed. Defaults to the settled spot price."""

    variable: str = "PPBOGReal"
    version: str = "TXR"


@dataclass(frozen=True)
class DateRange:
    """Calendar days from ``start`` to ``end``, both inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"the date range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    def contains(self, day: Column) -> Column:
        return day.between(self.start, self.end)

    def overlaps(self, start: Column, end: Column) -> Column:
        """Check whether ``[start, end]`` overlaps this range. A reversed interval never does."""
        return (start <= self.end) & (end >= self.start) & (start <= end)

    def split(self, max_days: int) -> Iterator["DateRange"]:
        """Split this range into consecutive chunks of at most ``max_days`` days."""
        if max_days < 1:
            raise ValueError("a window needs at least one day")
        for offset in range(0, (self.end - self.start).days + 1, max_days):
            chunk_start = self.start + timedelta(offset)
            yield DateRange(
                chunk_start, min(chunk_start + timedelta(max_days - 1), self.end)
            )


SPOT_PRICE = PriceSeries()
REPORT_PERIOD = DateRange(date(2024, 7, 9), date(2024, 7, 20))
