"""Fetch market datasets for a date range, requesting multiple windows in parallel.

Spark tasks send the requests and retry each until it returns a usable response. Raw responses are
stored unmodified, so decoding and reporting can be rerun without calling the service.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridposition.functions.times import time_literal
from gridposition.market import DateRange
from gridposition.sources.market_service import (
    DATASETS,
    Dataset,
    MarketService,
    Message,
)
from gridposition.sources.replies import REQUEST_KEYS, reply_sort_key, with_reply_fault
from gridposition.sources.schemas import COMMITMENT_RESPONSES
from gridposition.storage.scratch import checkpoint_to_parquet
from gridposition.storage.tables import Table
from gridposition.transport import parse_json_object

logger = logging.getLogger(__name__)

_REPLY_SCHEMA = f"feed string, {COMMITMENT_RESPONSES.ddl}"
_TICKETED_REPLY_SCHEMA = f"{_REPLY_SCHEMA}, ticket string"


class ReplyStore:
    """Append-only log of all API responses, including failures, used to avoid redundant fetches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = Table(
            spark, path, f"{_REPLY_SCHEMA}, fault string, body_sha256 string"
        )

    def fetch(
        self,
        service: MarketService,
        period: DateRange,
        datasets: Sequence[Dataset] = DATASETS,
        days_per_commit: int = 28,
        fresh_since: datetime = datetime.min,
        settling_days: int | None = None,
    ) -> DataFrame:
        """Send and retry the requests for ``period`` that have no usable stored response.

        A retried Spark task resends its requests, but their responses are stored only once.

        Args:
            days_per_commit: Responses are committed after each pass over this many days, which
                bounds the work lost on an interruption.
            fresh_since: Refetch requests whose stored response predates this UTC time.
            settling_days: Also refetch responses retrieved while the service could still revise
                their window, that is, up to this many days after the window's last day.

        Returns:
            The requests covering ``period``, whether sent by this call or an earlier one.
        """
        is_fresh = col("fetched_at") >= time_literal(fresh_since)
        if settling_days is not None:
            is_fresh &= (
                datediff(col("fetched_at").cast("date"), "window_end") > settling_days
            )
        planned_requests = []
        for batch_period in period.split(days_per_commit):
            logger.info("fetching %s", batch_period)
            requests = service.requests(self.spark, datasets, batch_period)
            self._fetch(service, requests, is_fresh)
            planned_requests.append(requests.select(REQUEST_KEYS))
        return reduce(DataFrame.union, planned_requests)

    def replies(self, feed: str, requests: DataFrame | None = None) -> DataFrame:
        """Return a feed's fetch log, optionally filtered to the responses to ``requests``.

        Fetches of different periods can have overlapping windows. A report must use only the
        requests from its own fetch to avoid double-counting the overlapping days.
        """
        fetch_log = self.table.read() if requests is None else self.replies_to(requests)
        return fetch_log.where(col("feed") == feed).select(
            *COMMITMENT_RESPONSES.columns
        )

    def replies_to(self, requests: DataFrame) -> DataFrame:
        """Return the stored responses to ``requests``, including ``feed`` and ``fault``."""
        return self.table.read().join(requests, REQUEST_KEYS, "semi")

    def summary(self) -> DataFrame:
        """Return the attempt count and latest response metadata for each feed and request."""
        latest_cols = [
            "response_id",
            "window_start",
            "window_end",
            "http_status",
            "usable",
            "body_sha256",
        ]
        return (
            self.table.read()
            .withColumn("usable", col("fault").isNull())
            .groupBy(REQUEST_KEYS)
            .agg(
                F.count("*").cast("int").alias("attempts"),
                max_by(struct(*latest_cols), reply_sort_key()).alias("last"),
            )
            .select(*REQUEST_KEYS, "attempts", "last.*")
        )

    def _fetch(
        self, service: MarketService, requests: DataFrame, is_fresh: Column
    ) -> None:
        pending = self._with_progress(requests, is_fresh).where(isnull("last_answer"))
        for _ in islice(count(), service.max_passes):
            pending = checkpoint_to_parquet(pending.drop("last_answer"), "pending")
            if pending.isEmpty():
                return
            responses = with_reply_fault(_send(service, pending))
            self.table.append(responses.withColumn("body_sha256", sha2("body", 256)))
            pending = self._worth_retrying(pending)

    def _with_progress(self, requests: DataFrame, condition: Column) -> DataFrame:
        """Add the sort keys of each request's latest responses.

        ``last_reply`` considers all responses; ``last_answer`` only usable ones that satisfy
        ``condition``.
        """
        usable_sort_key = when(col("fault").isNull() & condition, reply_sort_key())
        progress = (
            self.table.read()
            .groupBy(REQUEST_KEYS)
            .agg(
                F.max(reply_sort_key()).alias("last_reply"),
                F.max(usable_sort_key).alias("last_answer"),
            )
        )
        return requests.join(progress, REQUEST_KEYS, "left")

    def _worth_retrying(self, sent_requests: DataFrame) -> DataFrame:
        """Return the requests that received only unusable responses in the last pass."""

        def is_new(col_name: str) -> Column:
            return coalesce(col(col_name) > col("before"), isnotnull(col_name))

        progress = self._with_progress(
            sent_requests.withColumnRenamed("last_reply", "before"), lit(True)
        )
        return progress.where(is_new("last_reply") & ~is_new("last_answer")).drop(
            "before"
        )


def _take_until_usable(responses: Iterator[Message]) -> Iterator[Message]:
    """Yield responses up to and including the first usable one."""
    for response in responses:
        yield response
        if (
            response["http_status"] == 200
            and parse_json_object(response["body"]) is not None
        ):
            return


def _send(service: MarketService, requests: DataFrame) -> DataFrame:
    """Return the responses from one pass over ``requests``, which are sent lazily on evaluation."""
    attempts = service.attempts
    schema = to_arrow_schema(StructType.fromDDL(_TICKETED_REPLY_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                (request,) = batch.slice(row_index, 1).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(_take_until_usable(attempts(request))), schema
                )

    return service.redeem(
        service.prepare(requests).mapInArrow(fetch_partition, _TICKETED_REPLY_SCHEMA)
    ).drop("ticket")
