"""Decode historical deliveries incrementally, so an interruption loses at most one slice.

A slice is an ID range that is pushed down to the scan as a filter. Each commit holds one validation
row per delivery, with its ``fault``, and one total per delivery, plant and day. The current version
of each file or request is resolved afterwards, from these compact rows.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from gridposition.jobs.ingest import Deliveries
from gridposition.market import CAPACITY, COMMITMENTS
from gridposition.operators.normalize import (
    day_to_midnight,
    has_invalid_timestamp,
    require_valid_timestamps,
)
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.operators.time_formats import INFER
from gridposition.sources.replies import FetchLog, current_replies, decode_commitments
from gridposition.sources.workbooks import Workbooks, current_versions
from gridposition.storage.tables import Table

logger = logging.getLogger(__name__)

SLICE_SIZE = 100_000

_ID_COLUMN_BY_FEED = {CAPACITY: "workbook_id", COMMITMENTS: "response_id"}

# Maps raw deliveries to (validation results, readings of the current versions among them).
Decoder = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def _decode_workbooks(received: DataFrame) -> tuple[DataFrame, DataFrame]:
    workbooks = Workbooks(received)
    return workbooks.files(), workbooks.current_readings()


def _decode_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    fetch_log = FetchLog(COMMITMENTS, replies)
    return fetch_log.verdicts, decode_commitments(fetch_log.current())


class DecodedHistory:
    """Manages the ``decoded_capacity`` and ``decoded_commitments`` tables under a directory."""

    def __init__(self, deliveries: Deliveries, folder: str) -> None:
        self._deliveries = deliveries
        self._tables = {
            feed: Table(deliveries.spark, f"{folder}/decoded_{feed}")
            for feed in _ID_COLUMN_BY_FEED
        }

    def complete(self, slice_size: int = SLICE_SIZE) -> None:
        """Decode all unprocessed deliveries, ``slice_size`` per commit.

        A feed with an inferred timestamp format is one slice, because inference uses all its rows.
        """
        self._complete(CAPACITY, _decode_workbooks, slice_size)
        self._complete(COMMITMENTS, _decode_replies, slice_size)

    def verdicts(self, feed: str) -> DataFrame:
        """Return the metadata and ``fault`` of every delivery in the feed, without the payload."""
        return self._tables[feed].read().where(isnotnull("verdict")).select("verdict.*")

    def readings(self, feed: str) -> DataFrame:
        """Return one aggregated reading per plant and day for each current delivery."""
        current = (current_versions if feed == CAPACITY else current_replies)(
            self.verdicts(feed)
        )
        daily_totals = (
            self._tables[feed]
            .read()
            .select("sums.*")
            .join(current, _ID_COLUMN_BY_FEED[feed], "semi")
        )
        readings = day_to_midnight(daily_totals)
        return (
            require_valid_timestamps(readings)
            if self._deliveries.times.strict
            else readings
        )

    def _complete(self, feed: str, decode: Decoder, slice_size: int) -> None:
        table = self._tables[feed]
        raw_df = self._deliveries.raw[feed]
        id_col = col(_ID_COLUMN_BY_FEED[feed])
        time_formats = replace(self._deliveries.times, strict=False)
        while True:
            high_watermark = table.mark("through")
            pending = (
                raw_df
                if high_watermark is None
                else raw_df.where(id_col > high_watermark)
            )
            ids = pending.select(id_col)
            ids = (
                ids
                if getattr(time_formats, feed) == INFER
                else ids.orderBy(id_col).limit(slice_size)
            )
            max_id = ids.agg(F.max(id_col)).first()[0]
            if max_id is None and table.exists():
                return
            validation_results, readings = decode(pending.where(id_col <= max_id))
            slice_df = _nest_as_struct(validation_results, "verdict").unionByName(
                _nest_as_struct(
                    _sums(time_formats.read(feed, readings), _ID_COLUMN_BY_FEED[feed]),
                    "sums",
                ),
                allowMissingColumns=True,
            )
            table.append(slice_df, through=max_id)
            logger.info(
                "decoded %s through %s %s", feed, _ID_COLUMN_BY_FEED[feed], max_id
            )


def _sums(readings: DataFrame, id_col: str) -> DataFrame:
    """Sum kWh per delivery, plant and day; the sum is null if all its values are missing.

    Invalid timestamp strings are preserved so that strict mode can report them on read.
    """
    invalid_time_text = when(has_invalid_timestamp(), col("time_text")).alias(
        "time_text"
    )
    return readings.groupBy(id_col, *PLANT_DAY_KEYS, invalid_time_text).agg(
        F.sum("kwh").alias("kwh")
    )


def _nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    return df.select(struct("*").alias(name))
