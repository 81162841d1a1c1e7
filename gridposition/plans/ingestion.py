"""Plans for fetching, decoding, validating and merging the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from gridposition.analytics.fetch_quality import summarize_fetch_status
from gridposition.jobs import ingest, validate
from gridposition.jobs.fetch import ReplyStore
from gridposition.jobs.merge import CurrentCommitments, CurrentPrices
from gridposition.market import COMMITMENTS, PRICES, REPORT_PERIOD
from gridposition.sources.landing import LandingZone
from gridposition.sources.market_service import RecordedMarketService
from gridposition.sources.replies import (
    FetchLog,
    decode_commitments,
    decode_prices,
    with_reply_fault,
)
from gridposition.sources.workbook_folder import WorkbookArchive
from gridposition.sources.workbooks import Workbooks
from gridposition.storage.scratch import new_scratch_path


def scan_dataset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the report period from the recorded log and return the status of each request."""
    landing = LandingZone(spark, data_dir)
    store = ReplyStore(spark, new_scratch_path(spark, "replies"))
    store.fetch(
        RecordedMarketService(landing.commitment_replies, landing.price_replies),
        REPORT_PERIOD,
    )
    return store.summary()


def check_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all requests succeeded for each feed and day, so the data is safe to report on."""
    landing = LandingZone(spark, data_dir)
    return summarize_fetch_status(landing.commitment_replies, landing.price_replies)


def unnest_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid commitment response into records, including superseded responses."""
    valid_df = with_reply_fault(LandingZone(spark, data_dir).commitment_replies).where(
        isnull("fault")
    )
    return decode_commitments(valid_df).select(
        "response_id", "record_no", "plant", "unit", "time_text", "kwh"
    )


def ingest_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the current response for each request and write a typed commitments table."""
    responses_df = LandingZone(spark, data_dir).commitment_replies
    return ingest.ingest_commitments(
        responses_df, new_scratch_path(spark, "commitments")
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the current response for each request and write a typed prices table."""
    responses_df = LandingZone(spark, data_dir).price_replies
    return ingest.ingest_prices(responses_df, new_scratch_path(spark, "prices"))


def scan_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the workbooks as files and list their sizes, checksums, duplicates and readability."""
    archive = WorkbookArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(LandingZone(spark, data_dir).workbooks)
    return archive.inventory()


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every readable workbook, including superseded workbooks."""
    readings_df = Workbooks(LandingZone(spark, data_dir).workbooks).all_readings()
    return readings_df.select("workbook_id", "sheet_row", "plant", "unit", "ts", "kwh")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the current version of each workbook and write a typed capacity readings table."""
    workbooks_df = LandingZone(spark, data_dir).workbooks
    return ingest.ingest_workbooks(workbooks_df, new_scratch_path(spark, "capacity"))


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed feeds into clean and quarantine tables, and return the quarantined rows."""
    return validate.validate_feeds(
        *LandingZone(spark, data_dir).feeds, new_scratch_path(spark, "feeds")
    )


def merge_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest value of each landed commitment, then upsert newly fetched commitments."""
    landing = LandingZone(spark, data_dir)
    target_table = CurrentCommitments(
        spark, new_scratch_path(spark, "current-commitments")
    )
    target_table.load(landing.commitments)
    responses_df = FetchLog(COMMITMENTS, landing.commitment_replies).current()
    return target_table.merge(decode_commitments(responses_df))


def merge_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest value of each landed price, then upsert newly fetched prices."""
    landing = LandingZone(spark, data_dir)
    target_table = CurrentPrices(spark, new_scratch_path(spark, "current-prices"))
    target_table.load(landing.prices)
    return target_table.merge(
        decode_prices(FetchLog(PRICES, landing.price_replies).current())
    )
