"""Ingest raw deliveries into typed tables.

Each job overwrites two tables under its output folder: ``rows``, and ``set_aside``, which holds
every undecodable response or workbook with its ``fault``. A corrupt delivery never fails a job.
"""

import copy
from collections.abc import Collection

from pyspark.sql import DataFrame

from gridposition.market import CAPACITY, COMMITMENTS, PRICES, DateRange
from gridposition.operators.time_formats import ISO_TIME_FORMATS, TimeFormats
from gridposition.sources.landing import LandingZone
from gridposition.sources.replies import FetchLog, decode_commitments, decode_prices
from gridposition.sources.workbooks import Workbooks
from gridposition.storage.tables import Table


class Deliveries:
    """Wraps the three raw inputs of a report and exposes their current readings and prices."""

    def __init__(
        self,
        commitment_replies: DataFrame,
        price_replies: DataFrame,
        workbooks: DataFrame,
        times: TimeFormats = ISO_TIME_FORMATS,
    ) -> None:
        self.spark = workbooks.sparkSession
        self.times = times
        self.raw = {
            COMMITMENTS: commitment_replies,
            PRICES: price_replies,
            CAPACITY: workbooks,
        }
        self.workbooks = Workbooks(workbooks)
        self.commitment_log = FetchLog(COMMITMENTS, commitment_replies)
        self.price_log = FetchLog(PRICES, price_replies)

    @classmethod
    def landed(cls, landing: LandingZone) -> "Deliveries":
        """Load the deliveries from a landing zone."""
        responses = landing.commitment_replies, landing.price_replies
        return cls(*responses, landing.workbooks, landing.times)

    def needed_for(
        self, period: DateRange | None, plants: Collection[str] | None
    ) -> "Deliveries":
        """Return a copy with the fetch logs and sheets pruned to what ``period`` and ``plants`` need."""
        pruned = copy.copy(self)
        if period is not None:
            pruned.commitment_log = self.commitment_log.around(period)
            pruned.price_log = self.price_log.around(period)
        if not self.times.strict:
            pruned.workbooks = self.workbooks.of_plants(plants)
        return pruned

    @property
    def feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Capacity, commitments and prices, in the argument order the report expects."""
        return self.capacity(), self.commitments(), self.prices()

    def capacity(self) -> DataFrame:
        """Return all rows from the latest readable workbook for each file name."""
        return self.times.read(CAPACITY, self.workbooks.current_readings())

    def commitments(self, period: DateRange | None = None) -> DataFrame:
        """Return all commitments from the current responses whose window overlaps ``period``."""
        return self.times.read(
            COMMITMENTS, decode_commitments(self.commitment_log.current(period))
        )

    def prices(self, period: DateRange | None = None) -> DataFrame:
        """Return all prices from the current responses whose window overlaps ``period``."""
        return self.times.read(PRICES, decode_prices(self.price_log.current(period)))

    def verdicts(self) -> DataFrame:
        """Return the responses from both market feeds with their ``fault``, excluding the bodies."""
        return self.commitment_log.verdicts.unionByName(self.price_log.verdicts)


def _write_ingest_output(
    decoded_df: DataFrame, rejected_df: DataFrame, output: str
) -> DataFrame:
    Table(decoded_df.sparkSession, f"{output}/set_aside").replace(rejected_df)
    return Table(decoded_df.sparkSession, f"{output}/rows").replace(decoded_df)


def ingest_commitments(responses: DataFrame, output: str) -> DataFrame:
    """Write the records from each request's latest usable response and return the stored rows."""
    log = FetchLog(COMMITMENTS, responses)
    columns = ["response_id", "record_no", "plant", "unit", "ts", "kwh"]
    return _write_ingest_output(
        decode_commitments(log.current()).select(columns), log.unusable(), output
    )


def ingest_prices(responses: DataFrame, output: str) -> DataFrame:
    """Write the prices from each request's latest usable response and return the stored rows."""
    log = FetchLog(PRICES, responses)
    columns = [
        "response_id",
        "record_no",
        "ts",
        "price_variable",
        "price_version",
        "price",
    ]
    return _write_ingest_output(
        decode_prices(log.current()).select(columns), log.unusable(), output
    )


def ingest_workbooks(raw_workbooks: DataFrame, output: str) -> DataFrame:
    """Write the readings from each file name's latest readable workbook and return the stored rows."""
    workbooks = Workbooks(raw_workbooks)
    columns = ["workbook_id", "sheet_row", "plant", "unit", "ts", "kwh"]
    return _write_ingest_output(
        workbooks.current_readings().select(columns), workbooks.unreadable(), output
    )
