"""CLI command handlers. Each function's docstring is used as the command's help text."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridposition.jobs.daily_report import run_live_report_job, run_report_job
from gridposition.jobs.fetch import ReplyStore
from gridposition.jobs.fleet_report import FleetReport
from gridposition.jobs.ingest import (
    Deliveries,
    ingest_commitments,
    ingest_prices,
    ingest_workbooks,
)
from gridposition.jobs.merge import CurrentCommitments, CurrentPrices
from gridposition.jobs.outlook import ForecastStore
from gridposition.jobs.publish import publish_reports
from gridposition.jobs.type_times import normalize_feed_timestamps
from gridposition.jobs.validate import validate_feeds
from gridposition.market import CAPACITY, COMMITMENTS, PRICES, DateRange, PriceSeries
from gridposition.operators.portfolios import get_trader_ids
from gridposition.operators.time_formats import ISO_TIME_FORMATS, TimeFormats
from gridposition.plans.catalog import discover_queries, get_query_description
from gridposition.session import create_cluster_session, create_local_session
from gridposition.sinks.hosts import FileHost, FolderHost, HttpFileHost
from gridposition.sinks.report_csv import write_report_csv
from gridposition.sources.landing import LandingZone
from gridposition.sources.market_service import HttpMarket
from gridposition.sources.replies import (
    require_complete_fetch,
    require_all_days_requested,
)
from gridposition.sources.workbook_folder import scan_binary_files
from gridposition.sources.workbook_links import download_workbooks
from gridposition.storage.folders import Folder
from gridposition.storage.tables import DailyTable, Table
from gridposition.streaming import monitors, totals

STREAM_JOBS = {
    "fleet-report": totals.FleetReportStream,
    "daily-commitments": totals.DailyCommitmentsStream,
    "current-capacity": totals.CurrentCapacityStream,
    "workbook-capacity": totals.WorkbookCapacityStream,
    "overcommit-alerts": monitors.OvercommitAlerts,
    "silent-plants": monitors.PlantInactivityAlerts,
    "fetch-health": monitors.FetchHealthMonitor,
}


def list_queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30}{get_query_description(query_fn)}")


def query(options: Namespace) -> None:
    """Run a built-in query and show its first rows, or write the full result as Parquet."""
    result = discover_queries()[options.name](_get_spark_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def report(options: Namespace) -> None:
    """Build and deliver a portfolio report from landed API responses and workbooks."""
    run = run_report_job(
        _deliveries(options),
        options.output,
        _build_file_host(options),
        **_get_scope_options(options),
    )
    run.receipt.show(truncate=False)


def live(options: Namespace) -> None:
    """Fetch from the market service and the workbook store, then build and deliver the report."""
    run = run_live_report_job(
        _get_spark_session(options),
        _build_market_client(options),
        _load_workbooks(options),
        options.output,
        _build_file_host(options),
        times=_times(options),
        **_get_freshness_options(options),
        **_get_scope_options(options),
    )
    run.receipt.show(truncate=False)


def fetch(options: Namespace) -> None:
    """Fetch and store market service responses for a date range; fail if any are missing."""
    store = ReplyStore(_get_spark_session(options), options.output)
    period = _get_date_range(options)
    requests = store.fetch(
        _build_market_client(options), period, **_get_freshness_options(options)
    )
    require_complete_fetch(store.replies_to(requests), period, options.output)


def check(options: Namespace) -> None:
    """Verify that each day in a date range was requested and each request has a usable response."""
    period = _get_date_range(options)
    validation_results = _deliveries(options).needed_for(period, plants=None).verdicts()
    require_complete_fetch(validation_results, period, options.output)
    require_all_days_requested(validation_results, period)
    print("complete")


def ingest(options: Namespace) -> None:
    """Decode the landed API responses and workbooks into typed tables."""
    landing = _build_landing(options)
    ingest_commitments(landing.commitment_replies, f"{options.output}/commitments")
    ingest_prices(landing.price_replies, f"{options.output}/prices")
    ingest_workbooks(landing.workbooks, f"{options.output}/capacity")


def validate(options: Namespace) -> None:
    """Split the landed feeds into clean tables and a quarantine table."""
    quarantine = validate_feeds(*_build_landing(options).feeds, options.output)
    quarantine.groupBy("feed").count().show()


def type_times(options: Namespace) -> None:
    """Infer each source's timestamp format and store the landed feeds with parsed timestamps."""
    feeds = dict(
        zip((CAPACITY, COMMITMENTS, PRICES), _build_landing(options).feeds, strict=True)
    )
    summary = normalize_feed_timestamps(options.output, options.strict, **feeds)
    summary.groupBy("feed", "time_format").sum("row_count", "bad_rows").show()


def merge(options: Namespace) -> None:
    """Upsert the landed API responses into the current commitments and prices tables."""
    spark = _get_spark_session(options)
    landing = _build_landing(options)
    updates = _deliveries(options)
    commitments = CurrentCommitments(spark, f"{options.output}/commitments")
    if not commitments.table.exists():
        commitments.load(landing.commitments)
    commitments.merge(updates.commitments())

    prices = CurrentPrices(spark, f"{options.output}/prices")
    if not prices.table.exists():
        prices.load(landing.prices)
    prices.merge(updates.prices())


def build(options: Namespace) -> None:
    """Build and store the fleet report from the landed feeds."""
    _build_fleet_report(options).load(*_build_landing(options).feeds)


def refresh(options: Namespace) -> None:
    """Recompute the days of the stored fleet report that are affected by new deliveries."""
    days = _build_fleet_report(options).refresh(*_deliveries(options).feeds)
    print(f"restated {len(days)} days")


def backfill(options: Namespace) -> None:
    """Start or resume a backfill of the fleet report from raw deliveries."""
    is_complete = _build_fleet_report(options).backfill(
        _deliveries(options),
        options.window_days,
        options.max_windows,
        options.slice_size,
    )
    print("complete" if is_complete else "windows remain; run again to resume")


def export(options: Namespace) -> None:
    """Export the stored fleet report to a new directory as sorted CSV."""
    write_report_csv(_read_stored_report(options), options.output)


def publish(options: Namespace) -> None:
    """Publish each trader's portion of the stored fleet report."""
    portfolios = _build_landing(options).portfolios
    receipts = publish_reports(
        _read_stored_report(options),
        portfolios,
        get_trader_ids(portfolios),
        options.output,
        _build_file_host(options),
        options.connections,
    )
    receipts.groupBy("outcome").count().show()


def outlook(options: Namespace) -> None:
    """Predict each plant's commitment and deficit risk for a day using the stored models."""
    landing = _build_landing(options)
    job = ForecastStore(landing.capacity, landing.commitments, options.output)
    if options.train:
        job.train(before=options.day)
    job.predict(options.day).show(truncate=False)


def stream(options: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAM_JOBS[options.name](_get_spark_session(options), options.output)
    if isinstance(job, monitors.OvercommitAlerts) and options.data:
        job.set_capacity(_build_landing(options).capacity)
    trigger = {"processingTime": options.every} if options.every else {}
    job.start(options.inbox, options.max_batch_bytes, **trigger).awaitTermination()


def superseded(options: Namespace) -> None:
    """List the directories that a table no longer references, for a retention job to expire."""
    for folder in Table(_get_spark_session(options), options.table).superseded():
        print(folder)


def _get_spark_session(options: Namespace) -> SparkSession:
    return (
        create_local_session(options.cores)
        if options.cores
        else create_cluster_session()
    )


def _build_landing(options: Namespace) -> LandingZone:
    return LandingZone(_get_spark_session(options), options.data, _times(options))


def _deliveries(options: Namespace) -> Deliveries:
    return Deliveries.landed(_build_landing(options))


def _get_date_range(options: Namespace) -> DateRange:
    return DateRange(options.start, options.end)


def _times(options: Namespace) -> TimeFormats:
    if "strict_times" not in options:
        return ISO_TIME_FORMATS
    formats = options.capacity_times, options.commitments_times, options.prices_times
    return TimeFormats(*formats, strict=options.strict_times)


def _get_rule_options(options: Namespace) -> dict[str, Any]:
    return {
        "series": PriceSeries(options.price_variable, options.price_version),
        "drop_nulls": options.drop_nulls,
        "unknown_label": options.unknown_label or None,
    }


def _get_scope_options(options: Namespace) -> dict[str, Any]:
    return {
        "period": _get_date_range(options),
        "plants": options.plants,
        "file_name": options.file_name,
        "hold_back": options.hold_back,
        **_get_rule_options(options),
    }


def _build_market_client(options: Namespace) -> HttpMarket:
    return HttpMarket(options.market_url, options.window_days, options.connections)


def _get_freshness_options(options: Namespace) -> dict[str, Any]:
    now = datetime.now(UTC).replace(tzinfo=None)
    max_age_hours = options.max_age_hours
    fresh_since = (
        datetime.min if max_age_hours is None else now - timedelta(hours=max_age_hours)
    )
    return {"fresh_since": fresh_since, "settling_days": options.settling_days}


def _load_workbooks(options: Namespace) -> DataFrame:
    spark = _get_spark_session(options)
    if options.workbooks:
        return scan_binary_files(spark, options.workbooks)
    links = spark.read.csv(options.workbook_links, header=True)
    return download_workbooks(links, options.connections)


def _build_fleet_report(options: Namespace) -> FleetReport:
    return FleetReport(
        _get_spark_session(options), options.fleet, **_get_rule_options(options)
    )


def _read_stored_report(options: Namespace) -> DataFrame:
    report_table = DailyTable(_get_spark_session(options), f"{options.fleet}/report")
    return report_table.read_range(options.start, options.end)


def _build_file_host(options: Namespace) -> FileHost:
    if options.host:
        return HttpFileHost(*options.host, folder_id=options.host_folder)
    return FolderHost(
        Folder(_get_spark_session(options), options.drop_folder).qualified()
    )
