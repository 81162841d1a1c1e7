"""Validate and parse the market service's fetch log.

A request may have several replies: retries after failures, and refetches with newer values. A
reply is *usable* if its status is 200 and its body is a single well-formed JSON object. Only the
latest usable reply to each request is used.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    every,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    schema_of_variant,
    sequence,
    struct,
    when,
    zip_with,
)

from gridposition.functions.json_text import (
    is_json_object,
    parse_json_number,
    parse_json,
)
from gridposition.functions.times import parse_time
from gridposition.market import COMMITMENTS, PRICES, DateRange
from gridposition.operators.groups import ensure_parallelism
from gridposition.operators.normalize import truncate_to_day
from gridposition.storage.scratch import checkpoint, new_scratch_path
from gridposition.storage.tables import Table

# Composite key of a request; request IDs are unique only within a feed.
REQUEST_KEYS = ["feed", "request_id"]

# Maps each JSON field of a record to its Spark type and output column name.
# Valor is a variant because the service sends it as either a number or a string.
_COMMITMENT_RECORD_FIELDS = {
    "CodigoPlanta": ("string", "plant"),
    "Unidad": ("string", "unit"),
    "FechaHora": ("string", "time_text"),
    "Valor": ("variant", "value"),
}
_PRICE_RECORD_FIELDS = {
    "Fecha": ("string", "time_text"),
    "fecha": ("string", "other_time_text"),
    "CodigoVariable": ("string", "price_variable"),
    "Version": ("string", "price_version"),
    "Valor": ("variant", "value"),
}

_MAX_ERROR_EXAMPLES = 5


class IncompleteFetchError(RuntimeError):
    """Some requests in a date range have no usable reply; ``requests`` holds all of them."""

    def __init__(self, message: str, requests: DataFrame) -> None:
        super().__init__(message)
        self.requests = requests


class UnfetchedDaysError(RuntimeError):
    """Some days in a date range were never requested for a feed."""


def reply_sort_key() -> Column:
    """Return a sort key that orders a request's replies from oldest to newest."""
    return struct("fetched_at", "response_id")


def with_reply_fault(replies: DataFrame) -> DataFrame:
    """Add a ``fault`` column: bad_status, empty_body, malformed_body, or null if usable."""
    body = col("body")
    fault = (
        when(col("http_status") != 200, "bad_status")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(~is_json_object(body), "malformed_body")
    )
    return replies.withColumn("fault", fault)


def has_invalid_body() -> Column:
    """Return whether a reply has status 200 but an empty or malformed body."""
    return (col("http_status") == 200) & col("fault").isNotNull()


def summarize_requests(verdicts: DataFrame) -> DataFrame:
    """Return each request's date window, failure counts, and whether all its replies failed."""
    return verdicts.groupBy(REQUEST_KEYS).agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        count_if(col("http_status") != 200).alias("bad_status_replies"),
        count_if(has_invalid_body()).alias("bad_body_replies"),
        every(col("fault").isNotNull()).alias("failed"),
    )


def current_replies(verdicts: DataFrame) -> DataFrame:
    """Return the ``response_id`` of each request's latest usable reply. Expects a single feed."""
    return (
        verdicts.where(col("fault").isNull())
        .groupBy("request_id")
        .agg(F.max(reply_sort_key())["response_id"].alias("response_id"))
        .select("response_id")
    )


def filter_overlapping(df: DataFrame, period: DateRange | None) -> DataFrame:
    """Keep the requests or replies whose window overlaps ``period``, or all if it is None."""
    if period is None:
        return df
    return df.where(period.overlaps(col("window_start"), col("window_end")))


def failed_requests(verdicts: DataFrame, period: DateRange | None = None) -> DataFrame:
    """Return the requests with no usable reply, limited to those overlapping ``period`` if set."""
    return (
        filter_overlapping(summarize_requests(verdicts), period)
        .where("failed")
        .drop("failed")
    )


def _explode_window_days(period: DateRange) -> Column:
    first_day = greatest("window_start", lit(period.start))
    last_day = least("window_end", lit(period.end))
    return explode(sequence(first_day, last_day)).alias("trade_date")


def find_incomplete_days(verdicts: DataFrame, period: DateRange) -> DataFrame:
    """Return each ``trade_date`` in ``period`` that falls within a failed request's window."""
    return (
        failed_requests(verdicts, period)
        .select(_explode_window_days(period))
        .distinct()
    )


def describe_request(request: Row) -> str:
    return f"{request.feed} {request.request_id} ({request.window_start} to {request.window_end})"


def require_complete_fetch(
    verdicts: DataFrame, period: DateRange, output: str | None = None
) -> None:
    """Check, before building a report, that no day in ``period`` was only partially fetched.

    Raises:
        IncompleteFetchError: Some requests overlapping ``period`` have no usable reply. All are
            written to the ``failed_requests`` table under ``output`` (by default, a new scratch
            folder).
    """
    spark = verdicts.sparkSession
    failed = failed_requests(verdicts, period)
    table = Table(spark, f"{output or new_scratch_path(spark, 'gate')}/failed_requests")
    examples = failed.orderBy(REQUEST_KEYS).take(_MAX_ERROR_EXAMPLES)
    if examples or table.exists():
        failed = table.replace(failed)
    if examples:
        count = failed.count()
        details = ", ".join(map(describe_request, examples))
        suffix = ", ..." if count > len(examples) else ""
        raise IncompleteFetchError(
            f"{count} request(s) for {period} have no usable reply: {details}{suffix};"
            f" all are in the table {table.path}",
            failed,
        )


def require_all_days_requested(verdicts: DataFrame, period: DateRange) -> None:
    """Check that every day in ``period`` was requested for both feeds.

    A day that was never requested has no failed request, but is still incomplete.

    Raises:
        UnfetchedDaysError: Either feed has no request covering some day in ``period``.
    """
    windows = (
        summarize_requests(verdicts)
        .select("feed", "window_start", "window_end")
        .distinct()
    )
    covered = (
        filter_overlapping(windows, period)
        .select("feed", _explode_window_days(period))
        .distinct()
    )
    expected = {
        (feed, day.start) for feed in (COMMITMENTS, PRICES) for day in period.split(1)
    }
    if gaps := sorted(expected - set(covered.collect())):
        details = ", ".join(f"{feed} {day}" for feed, day in gaps)
        raise UnfetchedDaysError(f"no request covers {details}")


def _parse_records(record_type: str) -> Column:
    """Parse the body's ``result.records`` array, mapping non-object elements to null."""

    def parse_array(element_type: str) -> Column:
        envelope = parse_json(
            col("body"), f"result struct<records: array<{element_type}>>"
        )
        return envelope["result"]["records"]

    def parse_element(text: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant).eqNullSafe("STRING")
        return when(~is_string, parse_json(text, record_type))

    # One non-object element makes Spark null the whole array, so fall back to per-element parsing.
    fallback = zip_with(
        parse_array("string"), coalesce(parse_array("variant"), array()), parse_element
    )
    return coalesce(parse_array(record_type), fallback)


def unnest_records(replies: DataFrame, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Explode each body's ``result.records`` into rows, with a one-based ``record_no``.

    Missing fields are null, as are all fields of an element that is not an object.
    """
    source_type = f"struct<{', '.join(f'{field}: {dtype}' for field, (dtype, _) in fields.items())}>"
    target_type = (
        f"struct<{', '.join(f'{name}: {dtype}' for dtype, name in fields.values())}>"
    )
    records = _parse_records(source_type).cast(f"array<{target_type}>")
    return replies.select(
        "response_id",
        col("fetched_at").alias("received_at"),
        posexplode(records).alias("index", "record"),
    ).select(
        "response_id", (col("index") + 1).alias("record_no"), "record.*", "received_at"
    )


def decode_commitments(replies: DataFrame) -> DataFrame:
    """Parse commitment readings from usable replies, without filtering or deduplicating."""
    records = unnest_records(replies, _COMMITMENT_RECORD_FIELDS)
    parsed_cols = {
        "ts": parse_time(col("time_text")),
        "kwh": parse_json_number(col("value")),
    }
    return truncate_to_day(records.withColumns(parsed_cols).drop("value"))


def decode_prices(replies: DataFrame) -> DataFrame:
    """Parse prices from usable replies, accepting ``Fecha`` or ``fecha`` as the date field."""
    records = unnest_records(replies, _PRICE_RECORD_FIELDS)
    time_text = coalesce("time_text", "other_time_text")
    parsed_cols = {
        "time_text": time_text,
        "ts": parse_time(time_text),
        "price": parse_json_number(col("value")),
    }
    return truncate_to_day(
        records.withColumns(parsed_cols).drop("value", "other_time_text")
    )


class FetchLog:
    """One feed's replies. Bodies are validated once, after which replies are selected by ID."""

    def __init__(self, feed: str, replies: DataFrame) -> None:
        self.feed = feed
        self._replies = replies

    @cached_property
    def _spread(self) -> DataFrame:
        return ensure_parallelism(self._replies, "response_id")

    def around(self, period: DateRange) -> "FetchLog":
        """Narrow the log to a range containing all replies to the requests overlapping ``period``.

        The range is computed without reading bodies and pushed down to the scan as a filter, so a
        report on a few days does not validate years of replies.
        """
        requests = self._replies.groupBy("request_id").agg(
            F.min("window_start").alias("window_start"),
            F.max("window_start").alias("last_start"),
            F.max("window_end").alias("window_end"),
        )
        bounds = filter_overlapping(requests, period).select(
            F.min("window_start"), F.max("last_start")
        )
        in_range = col("window_start").between(*bounds.first())
        return FetchLog(self.feed, self._replies.where(in_range))

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation results: every reply with ``feed`` and ``fault`` added and no ``body``."""
        validated = (
            with_reply_fault(self._spread)
            .drop("body")
            .withColumn("feed", lit(self.feed))
        )
        return checkpoint(validated)

    def unusable(self) -> DataFrame:
        """Return the validation results for replies that cannot be decoded."""
        return self.verdicts.where(col("fault").isNotNull())

    def current(self, period: DateRange | None = None) -> DataFrame:
        """Return each request's latest usable reply, if its window overlaps ``period``."""
        latest_ids = current_replies(self.verdicts)
        return filter_overlapping(self._spread, period).join(
            latest_ids, "response_id", "semi"
        )

    def without_superseded(self) -> DataFrame:
        """Drop superseded replies, keeping all failures and each request's latest usable reply."""
        retained_ids = current_replies(self.verdicts).union(
            self.unusable().select("response_id")
        )
        return self._replies.join(retained_ids, "response_id", "semi")
