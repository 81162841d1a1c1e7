"""End-to-end job that builds and delivers a portfolio report from API responses and workbooks."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from gridposition.jobs.fetch import ReplyStore
from gridposition.jobs.ingest import Deliveries
from gridposition.jobs.land_workbooks import WorkbookStore
from gridposition.market import (
    CAPACITY,
    COMMITMENTS,
    PORTFOLIO,
    PRICES,
    REPORT_PERIOD,
    SELL,
    SETTLEMENT_DAYS,
    SPOT_PRICE,
    DateRange,
    PriceSeries,
)
from gridposition.operators.normalize import drop_null_rows, missing_field_reason
from gridposition.operators.position import filter_portfolio, find_unmatched_days
from gridposition.operators.prices import broadcast_join_on_date
from gridposition.operators.report import REPORT_COLUMNS, trade_report
from gridposition.operators.time_formats import ISO_TIME_FORMATS, TimeFormats
from gridposition.sinks.delivery import deliver
from gridposition.sinks.hosts import FileHost
from gridposition.sinks.receipts import NOT_AUTHORISED
from gridposition.sinks.report_csv import write_parts
from gridposition.sources.market_service import MarketService
from gridposition.sources.replies import (
    failed_requests,
    find_incomplete_days,
    require_complete_fetch,
)
from gridposition.storage.scratch import new_scratch_path, checkpoint_to_parquet
from gridposition.storage.tables import Table, collect_trade_dates

logger = logging.getLogger(__name__)

REPORT_FILE_NAME = "reporte_compra_venta.csv"


class LoginRefusedError(RuntimeError):
    """Authentication with the file host failed, so the report was written but not uploaded."""


class ReportRun(NamedTuple):
    """The result of a run: the stored report and its upload receipt."""

    report: DataFrame
    receipt: DataFrame


def run_report_job(
    deliveries: Deliveries,
    output: str,
    host: FileHost,
    period: DateRange | None = REPORT_PERIOD,
    plants: Sequence[str] | None = PORTFOLIO,
    series: PriceSeries = SPOT_PRICE,
    file_name: str = REPORT_FILE_NAME,
    hold_back: bool = False,
    drop_nulls: bool = False,
    unknown_label: str | None = SELL,
) -> ReportRun:
    """Build the portfolio report, write it as CSV, upload it and store the receipt.

    Each run overwrites the CSV in ``outbox`` and the ``report``, ``receipt``,
    ``unreadable_workbooks`` and ``undated_rows`` tables under ``output``. A rejected upload is
    recorded in the receipt and does not raise.

    Args:
        period: Date filter for commitments and prices. Capacity outside it is reported without a
            net position. With ``None``, all delivered data is reported and failures are only
            recorded in ``failed_requests``.
        hold_back: Report only the complete days instead of failing on a partial fetch.
            Incomplete days are recorded in ``held_back_days`` and deferred to a later run.
        drop_nulls: Drop incomplete rows, then any plant-days present in only one feed. These are
            recorded with a reason in ``removed_rows`` and ``removed_days``.
        unknown_label: Operation label for a null amount; ``None`` leaves it blank.

    Raises:
        IncompleteFetchError: A request for ``period`` has no usable response. Only the
            ``failed_requests`` table is written.
        UnreadableTimeError: Strict parsing is enabled and the input has an invalid timestamp.
        LoginRefusedError: Authentication with the file host failed.
    """

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        return Table(deliveries.spark, f"{output}/{name}").replace(df)

    deliveries = deliveries.needed_for(period, plants)
    if period is None or hold_back:
        overwrite_table(
            "failed_requests", failed_requests(deliveries.verdicts(), period)
        )
    else:
        require_complete_fetch(deliveries.verdicts(), period, output)

    logger.info("decoding the deliveries for %s", period or "all days")
    feeds = _stage_feeds(deliveries, period, plants)
    overwrite_table("unreadable_workbooks", deliveries.workbooks.unreadable())
    overwrite_table(
        "undated_rows", _union_feeds(feeds).where(isnull("ts")).drop("ts", "trade_date")
    )

    capacity, commitments, prices = feeds
    if period is not None:
        in_period = period.contains(col("trade_date"))
        commitments = commitments.where(in_period)
        prices = prices.where(in_period)
    if drop_nulls:
        flagged_feeds = [
            feed.withColumn("reason", missing_field_reason(feed)) for feed in feeds
        ]
        overwrite_table(
            "removed_rows", _union_feeds(flagged_feeds).where(isnotnull("reason"))
        )
        overwrite_table(
            "removed_days",
            find_unmatched_days(drop_null_rows(capacity), drop_null_rows(commitments)),
        )

    report = trade_report(
        capacity, commitments, prices, plants, series, drop_nulls, unknown_label
    )
    if hold_back:
        incomplete_days = find_incomplete_days(
            deliveries.verdicts(), period or DateRange(date.min, date.max)
        )
        report = _exclude_days(
            report, overwrite_table("held_back_days", incomplete_days)
        )
    report = overwrite_table("report", report)
    return ReportRun(report, _send(report, output, host, file_name))


def run_live_report_job(
    spark: SparkSession,
    market: MarketService,
    workbooks: DataFrame,
    output: str,
    host: FileHost,
    period: DateRange = REPORT_PERIOD,
    fresh_since: datetime = datetime.min,
    settling_days: int = SETTLEMENT_DAYS,
    times: TimeFormats = ISO_TIME_FORMATS,
    **report_options: Any,
) -> ReportRun:
    """Ingest data from the market service and the workbook store, then run the report job.

    The ``raw_replies``, ``raw_workbooks`` and ``decoded_workbooks`` tables under ``output`` are
    append-only. Later runs refetch any window last fetched before its data was final, and ingest
    and decode only the workbooks that changed.

    Args:
        workbooks: Workbook files from ``scan_binary_files`` or ``download_workbooks``.
        fresh_since: Also refetch requests whose latest usable response predates this UTC time.
        settling_days: Days after a trade date during which its data may be published or revised.
        report_options: Additional keyword arguments passed to ``run_report_job``.
    """
    store = ReplyStore(spark, f"{output}/raw_replies")
    requests = store.fetch(
        market, period, fresh_since=fresh_since, settling_days=settling_days
    )
    requests = checkpoint_to_parquet(requests, "requests")

    logger.info("landing new workbooks")
    decoded_workbooks = WorkbookStore(spark, output).land(workbooks)

    fetch_logs = (store.replies(feed, requests) for feed in (COMMITMENTS, PRICES))
    return run_report_job(
        Deliveries(*fetch_logs, decoded_workbooks, times),
        output,
        host,
        period,
        **report_options,
    )


def _union_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union the feeds by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feeds)


def _stage_feeds(
    deliveries: Deliveries, period: DateRange | None, plants: Sequence[str] | None
) -> list[DataFrame]:
    """Decode and checkpoint portfolio capacity, portfolio commitments and prices in one job."""
    decoded = {
        CAPACITY: filter_portfolio(deliveries.capacity(), plants),
        COMMITMENTS: filter_portfolio(deliveries.commitments(period), plants),
        PRICES: deliveries.prices(period),
    }
    feeds = {name: df.withColumn("feed", lit(name)) for name, df in decoded.items()}
    staged = checkpoint_to_parquet(_union_feeds(list(feeds.values())), "portfolio-rows")
    return [
        staged.where(col("feed") == name).select(feeds[name].columns) for name in feeds
    ]


def _exclude_days(report: DataFrame, days: DataFrame) -> DataFrame:
    """Remove ``days`` from the report, logging a warning for each."""
    for day in collect_trade_dates(days):
        logger.warning(
            "holding back %s: a request for that day has no usable reply", day
        )
    return broadcast_join_on_date(report, days, "anti").select(REPORT_COLUMNS)


def _send(report: DataFrame, output: str, host: FileHost, file_name: str) -> DataFrame:
    """Upload the report as a single CSV file, then store and return the receipt."""
    spark = report.sparkSession
    parts_path = new_scratch_path(spark, "report-parts")
    write_parts(report, parts_path)
    manifest = spark.range(1).select(
        lit(file_name).alias("file_name"), lit(parts_path).alias("parts")
    )
    upload_result = deliver(
        manifest, ["file_name"], f"{output}/outbox", host, resend=True, connections=1
    )
    receipt = Table(spark, f"{output}/receipt").replace(upload_result)
    receipt_row = receipt.first()
    if receipt_row.outcome == NOT_AUTHORISED:
        cause = f" ({receipt_row.error})" if receipt_row.error else ""
        raise LoginRefusedError(
            f"the file host granted no login{cause}; {file_name} was not sent"
        )
    logger.info("upload of %s: %s", file_name, receipt_row.outcome)
    return receipt
