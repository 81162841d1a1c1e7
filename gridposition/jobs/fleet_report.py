"""Build, backfill and incrementally refresh the stored fleet-wide report."""

import logging
from collections.abc import Iterable
from datetime import date
from itertools import batched, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull

from gridposition.jobs.decode_history import SLICE_SIZE, DecodedHistory
from gridposition.jobs.ingest import Deliveries
from gridposition.market import CAPACITY, COMMITMENTS, SELL, SPOT_PRICE, PriceSeries
from gridposition.operators.normalize import day_to_midnight, drop_null_rows
from gridposition.operators.position import (
    PLANT_DAY_KEYS,
    daily_balances,
    net_energy,
    position_from_balances,
)
from gridposition.operators.prices import is_midnight, filter_price_series
from gridposition.operators.report import build_priced_report, trade_report
from gridposition.sources.replies import failed_requests
from gridposition.storage.scratch import checkpoint
from gridposition.storage.tables import DailyTable, Table, collect_trade_dates

logger = logging.getLogger(__name__)

_BALANCES_SCHEMA = (
    "plant string, trade_date date, capacity_kwh double, commitment_kwh double"
)
_PRICES_SCHEMA = "trade_date date, price double"
_REPORT_SCHEMA = f"{_BALANCES_SCHEMA}, net_kwh double, price double, amount_mmcop double, operation string"


def store_fleet_report(
    capacity: DataFrame,
    commitments: DataFrame,
    prices: DataFrame,
    path: str,
    **options: Any,
) -> DataFrame:
    """Overwrite the daily table at ``path`` with the report for all plants and return the stored rows.

    ``options`` (``series``, ``drop_nulls`` and ``unknown_label``) are passed to ``trade_report``.
    """
    report = trade_report(capacity, commitments, prices, plants=None, **options)
    return DailyTable(report.sparkSession, path).replace(report)


class FleetReport:
    """Maintains the ``report`` table and its source tables, the daily ``balances`` and ``prices``.

    Persisting the source tables allows any day to be recomputed without the raw readings. It also
    retains commitments whose capacity has not arrived yet, which the report excludes.

    The options match those of ``trade_report``. Use the same ones for every run on a folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        series: PriceSeries = SPOT_PRICE,
        drop_nulls: bool = False,
        unknown_label: str | None = SELL,
    ) -> None:
        self.folder = folder
        self.series = series
        self.drop_nulls = drop_nulls
        self.unknown_label = unknown_label
        self.balances = DailyTable(spark, f"{folder}/balances", _BALANCES_SCHEMA)
        self.prices = Table(spark, f"{folder}/prices", _PRICES_SCHEMA)
        self.report = DailyTable(spark, f"{folder}/report", _REPORT_SCHEMA)
        self.failed_requests = Table(spark, f"{folder}/failed_requests")
        self.unreadable_workbooks = Table(spark, f"{folder}/unreadable_workbooks")

    def load(
        self, capacity: DataFrame, commitments: DataFrame, prices: DataFrame
    ) -> None:
        """Overwrite all three tables with a full load from complete feeds."""
        balances = self.balances.replace(
            self._balances_of(capacity, commitments), decoded=False
        )
        prices = self.prices.replace(self.relevant(prices))
        self.report.replace(self._report_of(balances, prices))

    def refresh(
        self, capacity: DataFrame, commitments: DataFrame, prices: DataFrame
    ) -> list[date]:
        """Apply new deliveries incrementally and return the recomputed days.

        Within a feed, new rows for a plant-day replace all stored rows for it; the same applies to
        a day's prices. Every step is idempotent, so a refresh can be retried after any failure.
        """
        new_balances = checkpoint(self._balances_of(capacity, commitments))
        balance_days = collect_trade_dates(new_balances)
        stored_balances = self.balances.read_days(balance_days)
        merged = stored_balances.join(new_balances, PLANT_DAY_KEYS, "full").select(
            *PLANT_DAY_KEYS,
            coalesce(new_balances.capacity_kwh, stored_balances.capacity_kwh).alias(
                "capacity_kwh"
            ),
            coalesce(new_balances.commitment_kwh, stored_balances.commitment_kwh).alias(
                "commitment_kwh"
            ),
        )
        self.balances.replace_days(merged, balance_days)

        new_prices = checkpoint(self.relevant(prices))
        self.prices.upsert(new_prices, ["trade_date"])

        affected_days = sorted({*balance_days, *collect_trade_dates(new_prices)})
        self.restate(affected_days)
        return affected_days

    def backfill(
        self,
        deliveries: Deliveries,
        window_days: int = 31,
        max_windows: int | None = None,
        slice_size: int = SLICE_SIZE,
    ) -> bool:
        """Backfill the report from raw deliveries in date windows and return whether it is complete.

        The deliveries are first decoded in slices. Each slice, and then each window, is committed
        atomically with its progress marker, so a later run resumes from the last commit.

        Args:
            window_days: Number of days with data per window.
            max_windows: Stop after this many windows, to split a long backfill across several runs.
            slice_size: Number of workbooks or responses to decode per commit.

        Raises:
            FileExistsError: The folder contains a report that was not created by a backfill.
        """
        if not self.balances.mark("decoded"):
            if self.report.exists():
                raise FileExistsError(
                    f"{self.report.path} is already built; refresh it instead"
                )
            self._decode(deliveries, slice_size)

        completed_windows = self.report.mark("windows", [])
        pending_days = [
            day
            for day in self.balances.days()
            if not any(
                start <= day.isoformat() <= end for start, end in completed_windows
            )
        ]
        windows = list(batched(pending_days, window_days))
        for window in islice(windows, max_windows):
            completed_windows = [
                *completed_windows,
                (window[0].isoformat(), window[-1].isoformat()),
            ]
            self.restate(window, windows=completed_windows)
            logger.info("finished the window from %s to %s", window[0], window[-1])
        return max_windows is None or len(windows) <= max_windows

    def restate(self, days: Iterable[date], **markers: Any) -> None:
        """Recompute the report for ``days`` from the stored balances and prices."""
        days = list(days)
        report = self._report_of(self.balances.read_days(days), self.prices.read())
        self.report.replace_days(report, days, **markers)

    def nets(self) -> DataFrame:
        """Return daily net energy, the input to most analyses, without rescanning the readings."""
        return net_energy(self.balances.read()).where(isnotnull("net_kwh"))

    def relevant(self, prices: DataFrame) -> DataFrame:
        """Filter ``prices`` to the rows the report can use and project them to the stored schema."""
        midnight_prices = filter_price_series(prices, self.series).where(is_midnight())
        return self._cleaned(midnight_prices).select("trade_date", "price")

    def _cleaned(self, feed: DataFrame) -> DataFrame:
        return drop_null_rows(feed) if self.drop_nulls else feed

    def _balances_of(self, capacity: DataFrame, commitments: DataFrame) -> DataFrame:
        return daily_balances(self._cleaned(capacity), self._cleaned(commitments))

    def _report_of(self, balances: DataFrame, prices: DataFrame) -> DataFrame:
        position = position_from_balances(
            balances.dropna() if self.drop_nulls else balances
        )
        return build_priced_report(
            position, day_to_midnight(prices), self.unknown_label
        )

    def _decode(self, deliveries: Deliveries, slice_size: int) -> None:
        """Decode the deliveries and store balances, prices, failed requests and unreadable workbooks."""
        history = DecodedHistory(deliveries, self.folder)
        history.complete(slice_size)
        response_statuses = history.verdicts(COMMITMENTS).unionByName(
            deliveries.price_log.verdicts
        )
        self.failed_requests.replace(failed_requests(response_statuses))
        self.unreadable_workbooks.replace(
            history.verdicts(CAPACITY).dropna(subset="fault")
        )
        self.prices.replace(self.relevant(deliveries.prices()))
        balances = self._balances_of(
            history.readings(CAPACITY), history.readings(COMMITMENTS)
        )
        self.balances.replace(balances, decoded=True)
