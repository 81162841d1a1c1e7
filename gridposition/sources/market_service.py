"""Clients for the market data service: live over HTTP, or replayed from a fetch log."""

import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, Protocol
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)

from gridposition.functions.json_text import is_json_object
from gridposition.market import COMMITMENTS, PRICES, DateRange
from gridposition.operators.groups import top_n_per_group, join_null_safe
from gridposition.operators.position import union_feeds
from gridposition.sources.replies import (
    REQUEST_KEYS,
    filter_overlapping,
    reply_sort_key,
)
from gridposition.transport import http_get, attempts_with_backoff

# A request or reply on an executor, keyed by fetch log column name.
Message = Mapping[str, Any]


@dataclass(frozen=True)
class Dataset:
    """A feed's dataset ID and date query parameter names in the market service."""

    feed: str
    dataset_id: str
    start_parameter: str
    end_parameter: str


PRICE_DATASET = Dataset(PRICES, "96D56E", "startDate", "endDate")
COMMITMENT_DATASET = Dataset(COMMITMENTS, "ff027b", "startdate", "enddate")
DATASETS = (COMMITMENT_DATASET, PRICE_DATASET)


class MarketService(Protocol):
    """Transport layer for a fetch. It returns replies; the fetch job decides whether to retry."""

    max_passes: int | None
    """Maximum passes over a request in one run; None to continue while it yields replies."""

    def requests(
        self, spark: SparkSession, datasets: Sequence[Dataset], period: DateRange
    ) -> DataFrame:
        """Return one row per ``feed`` and ``request_id`` needed to cover ``period``."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Partition one pass's requests across tasks and attach any data ``attempts`` needs.

        The input rows come from ``requests()``, plus ``last_reply`` if one is already stored.
        """

    def attempts(self, request: Message) -> Iterator[Message]:
        """Yield replies lazily, sending the request once per reply consumed. Runs on executors."""

    def redeem(self, replies: DataFrame) -> DataFrame:
        """Restore the body of each reply that ``attempts`` returned with a ``ticket`` reference."""


@dataclass(frozen=True)
class HttpMarket:
    """Client for the live service. Executors send one request per dataset and date window.

    Attributes:
        url: The endpoint, without a query string.
        connections: Maximum number of concurrent requests across the cluster.
        max_attempts: Maximum consecutive attempts. A request that exhausts them is deferred to
            the next pass, which starts once all other requests have been attempted.
        backoff_seconds: Delay before the first retry; doubles with each subsequent retry.
        get: Sends one request. Supply your own to add credentials or a proxy.
    """

    url: str
    window_days: int = 1
    connections: int = 8
    max_attempts: int = 5
    max_passes: int = 3
    backoff_seconds: float = 1.0
    get: Callable[[str], tuple[int, str | None]] = http_get

    def requests(
        self, spark: SparkSession, datasets: Sequence[Dataset], period: DateRange
    ) -> DataFrame:
        request_rows = [
            (
                dataset.feed,
                # Derive the ID from the window so later runs can recognise completed requests.
                int(f"{window.start:%Y%m%d}{window.end:%Y%m%d}"),
                window.start,
                window.end,
                self._address(dataset, window),
            )
            for dataset in datasets
            for window in period.split(self.window_days)
        ]
        schema = "feed string, request_id bigint, window_start date, window_end date, url string"
        return spark.createDataFrame(request_rows, schema)

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.connections)

    def attempts(self, request: Message) -> Iterator[Message]:
        for _ in attempts_with_backoff(self.max_attempts, self.backoff_seconds):
            status, body = self.get(request["url"])
            yield {
                **request,
                "response_id": secrets.randbits(63),
                "http_status": status,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "body": body,
            }

    def redeem(self, replies: DataFrame) -> DataFrame:
        return replies

    def _address(self, dataset: Dataset, window: DateRange) -> str:
        query = {
            dataset.start_parameter: window.start,
            dataset.end_parameter: window.end,
            "datasetId": dataset.dataset_id,
        }
        return f"{self.url}?{urlencode(query)}"


class RecordedMarketService:
    """Replays a fetch log offline, answering a request's n-th attempt with its n-th logged reply.

    Each pass loads a request's next ``max_attempts`` replies, so no task has to hold a long log.
    Later passes replay the rest.

    Python workers would hold several copies of a body, so any body over ``max_inline_bytes`` is
    replaced by its checksum (``ticket``) and a stub that is malformed only if the original is. The
    full body stays in the JVM and is joined back before the reply is validated and stored.
    """

    max_passes = None

    def __init__(
        self,
        commitment_replies: DataFrame,
        price_replies: DataFrame,
        max_attempts: int = 10,
        max_inline_bytes: int = 1 << 20,
    ) -> None:
        self._log = union_feeds(commitments=commitment_replies, prices=price_replies)
        self._max_attempts = max_attempts
        self._is_long = octet_length("body") > max_inline_bytes

    def requests(
        self, spark: SparkSession, datasets: Sequence[Dataset], period: DateRange
    ) -> DataFrame:
        feed_replies = self._log.where(
            col("feed").isin([dataset.feed for dataset in datasets])
        )
        return filter_overlapping(feed_replies, period).select(REQUEST_KEYS).distinct()

    def prepare(self, requests: DataFrame) -> DataFrame:
        pending_replies = join_null_safe(self._log, requests, REQUEST_KEYS).where(
            col("last_reply").isNull() | (reply_sort_key() > col("last_reply"))
        )
        stub = when(is_json_object(col("body")), "{}").otherwise("{")
        stubbed_replies = pending_replies.withColumns(
            {
                "ticket": when(self._is_long, _body_checksum()),
                "body": when(self._is_long, stub).otherwise(col("body")),
            }
        )
        reply_list = collect_list(struct("place", *self._log.columns, "ticket"))
        return (
            top_n_per_group(
                stubbed_replies, REQUEST_KEYS, [reply_sort_key()], self._max_attempts
            )
            .groupBy(REQUEST_KEYS)
            .agg(sort_array(reply_list).alias("script"))
        )

    @staticmethod
    def attempts(request: Message) -> Iterator[Message]:
        return iter(request["script"])

    def redeem(self, replies: DataFrame) -> DataFrame:
        join_keys = [*REQUEST_KEYS, "ticket"]
        large_bodies = (
            self._log.where(self._is_long)
            .select(
                *REQUEST_KEYS,
                _body_checksum().alias("ticket"),
                col("body").alias("long_body"),
            )
            .dropDuplicates(join_keys)
        )
        # Force a sort-merge join: bodies compress so well that Spark would try to broadcast them.
        joined = replies.join(large_bodies.hint("merge"), join_keys, "left")
        return joined.withColumn("body", coalesce("long_body", "body")).select(
            replies.columns
        )


def _body_checksum() -> Column:
    return sha2("body", 256)
