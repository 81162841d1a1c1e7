"""Track the delivery status of reports uploaded to the file host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct

from gridposition.functions.quantities import or_zero
from gridposition.operators.groups import join_null_safe
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.portfolios import join_traders
from gridposition.sinks.receipts import (
    ACCEPTED,
    RECEIPT_COLUMNS,
    has_credentials,
    with_receipt,
)
from gridposition.storage.scratch import checkpoint

_REPORT_KEY = ["trader_id", "report_date"]


def _parse_delivery_attempts(delivery_replies: DataFrame) -> DataFrame:
    with_login_status = delivery_replies.withColumn(
        "logged_in", has_credentials(col("auth_body"))
    )
    return with_receipt(with_login_status.drop("auth_body"))


def delivery_receipts(delivery_replies: DataFrame) -> DataFrame:
    """Return the outcome of each delivery attempt, excluding auth tokens.

    ``is_repeat`` flags accepted attempts for a report that had already been accepted.
    """
    attempts = checkpoint(_parse_delivery_attempts(delivery_replies))
    is_accepted = col("outcome") == ACCEPTED
    sort_key = struct("sent_at", "attempt_id")
    first_accepted = (
        attempts.where(is_accepted)
        .groupBy(_REPORT_KEY)
        .agg(F.min(sort_key).alias("first"))
    )
    return join_null_safe(attempts, first_accepted, _REPORT_KEY, "left").select(
        "attempt_id",
        *_REPORT_KEY,
        *RECEIPT_COLUMNS,
        (is_accepted & (sort_key > col("first"))).alias("is_repeat"),
    )


def missed_deliveries(
    capacity: DataFrame, portfolios: DataFrame, delivery_replies: DataFrame
) -> DataFrame:
    """Return reports that were expected within the delivery log's date range but never accepted.

    A report is expected for each day on which any of a trader's plants has capacity readings.
    """
    min_date, max_date = (
        delivery_replies.select(agg_fn("report_date")).scalar()
        for agg_fn in (F.min, F.max)
    )
    plant_days = (
        filter_with_plant_and_date(capacity)
        .select("plant", col("trade_date").alias("report_date"))
        .where(col("report_date").between(min_date, max_date))
        .distinct()
    )
    expected_reports = (
        join_traders(plant_days, portfolios)
        .groupBy(_REPORT_KEY)
        .agg(count("*").alias("plants"))
    )
    attempt_stats = (
        _parse_delivery_attempts(delivery_replies)
        .groupBy(_REPORT_KEY)
        .agg(
            count("*").alias("attempts"),
            F.max("sent_at").alias("last_sent_at"),
            bool_or(col("outcome") == ACCEPTED).alias("delivered"),
        )
    )
    return (
        expected_reports.join(attempt_stats, _REPORT_KEY, "left")
        .where(~col("delivered").eqNullSafe(True))
        .select(
            *_REPORT_KEY,
            "plants",
            or_zero("attempts").alias("attempts"),
            "last_sent_at",
        )
    )
