"""Plans for building, storing, exporting and delivering the buy/sell report."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.analytics import lineage, restatements
from gridposition.jobs import daily_report
from gridposition.jobs.fleet_report import FleetReport, store_fleet_report
from gridposition.jobs.ingest import Deliveries
from gridposition.jobs.publish import publish_reports
from gridposition.market import COMMITMENTS, PRICES
from gridposition.operators import position, report
from gridposition.operators.portfolios import get_trader_ids
from gridposition.sinks import report_csv
from gridposition.sinks.hosts import FolderHost, RecordedHost
from gridposition.sinks.receipts import RECEIPT_COLUMNS
from gridposition.sources.landing import LandingZone
from gridposition.sources.market_service import RecordedMarketService
from gridposition.sources.replies import FetchLog
from gridposition.storage.scratch import new_scratch_path
from gridposition.storage.tables import DailyTable


def trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net energy, its value and the buy/sell label for each portfolio plant and day."""
    return report.trade_report(*LandingZone(spark, data_dir).feeds)


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the portfolio report for review before delivery."""
    return report.preview_report(trade_report(spark, data_dir))


def daily_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's daily surplus or deficit in kWh, before pricing."""
    landing = LandingZone(spark, data_dir)
    return position.daily_position(landing.capacity, landing.commitments)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet report, dropping incomplete rows and leaving null amounts unlabelled."""
    feeds = LandingZone(spark, data_dir).feeds
    return report.trade_report(*feeds, plants=None, drop_nulls=True, unknown_label=None)


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for all plants to a table partitioned by day."""
    return store_fleet_report(
        *LandingZone(spark, data_dir).feeds, new_scratch_path(spark, "fleet")
    )


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fleet report as sorted CSV and return the lines written."""
    output_dir = new_scratch_path(spark, "csv")
    report_df = report.trade_report(*LandingZone(spark, data_dir).feeds, plants=None)
    report_csv.write_report_csv(report_df, output_dir)
    return report_csv.read_csv_lines(spark, output_dir)


def backfill_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fleet report from raw deliveries, stopping after one window and then resuming."""
    output_dir = new_scratch_path(spark, "backfill")
    deliveries = Deliveries.landed(LandingZone(spark, data_dir))
    FleetReport(spark, output_dir).backfill(deliveries, window_days=8, max_windows=1)
    resumed_job = FleetReport(spark, output_dir)
    resumed_job.backfill(deliveries)
    return resumed_job.report.read()


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fleet report from the landed feeds, then recompute the days with new deliveries."""
    landing = LandingZone(spark, data_dir)
    job = FleetReport(spark, new_scratch_path(spark, "refresh"))
    job.load(*landing.feeds)
    job.refresh(*Deliveries.landed(landing).feeds)
    return job.report.read()


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that new deliveries remove or add, to send as corrections."""
    landing = LandingZone(spark, data_dir)
    job = FleetReport(spark, new_scratch_path(spark, "changes"))
    job.load(*landing.feeds)
    snapshot_df = job.report.read()
    refreshed_days = job.refresh(*Deliveries.landed(landing).feeds)
    previous_df = snapshot_df.where(
        snapshot_df["trade_date"].isin([day.isoformat() for day in refreshed_days])
    )
    return restatements.diff_reports(previous_df, job.report.read_days(refreshed_days))


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job on the landed responses and workbooks, delivering to a drop folder."""
    output_dir = new_scratch_path(spark, "report-job")
    deliveries = Deliveries.landed(LandingZone(spark, data_dir))
    return daily_report.run_report_job(
        deliveries, output_dir, FolderHost(f"{output_dir}/host")
    ).report


def run_live_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the live job, fetching from the recorded log and delivering to a folder.

    The service replays the logged failures, then returns its latest valid response. The job fails
    if any request has no valid response.
    """
    landing = LandingZone(spark, data_dir)
    output_dir = new_scratch_path(spark, "live-job")
    market_service = RecordedMarketService(
        FetchLog(COMMITMENTS, landing.commitment_replies).without_superseded(),
        FetchLog(PRICES, landing.price_replies).without_superseded(),
    )
    host = FolderHost(f"{output_dir}/host")
    return daily_report.run_live_report_job(
        spark, market_service, landing.workbooks, output_dir, host
    ).report


def deliver_cleaned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job for all plants and days, without incomplete rows or default sell labels."""
    output_dir = new_scratch_path(spark, "cleaned-report")
    return daily_report.run_report_job(
        Deliveries.landed(LandingZone(spark, data_dir)),
        output_dir,
        FolderHost(f"{output_dir}/host"),
        period=None,
        plants=None,
        drop_nulls=True,
        unknown_label=None,
    ).report


def trace_report_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lineage table linking each report plant-day to its source workbooks and responses."""
    lineage_df = lineage.trace_report_sources(
        *Deliveries.landed(LandingZone(spark, data_dir)).feeds
    )
    return DailyTable(spark, new_scratch_path(spark, "report-sources")).replace(
        lineage_df
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each trader's report to a host that replays its latest responses; return the receipts."""
    landing = LandingZone(spark, data_dir)
    report_df = report.trade_report(*landing.feeds, plants=None)
    recipients_df = RecordedHost.recipients(
        get_trader_ids(landing.portfolios), landing.delivery_replies
    )
    output_dir = new_scratch_path(spark, "publish")
    receipts_df = publish_reports(
        report_df, landing.portfolios, recipients_df, output_dir, RecordedHost()
    )
    return receipts_df.select("trader_id", "report_rows", *RECEIPT_COLUMNS)
