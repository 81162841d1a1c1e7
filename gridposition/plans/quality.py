"""Data quality checks for the feeds, the report, revisions and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.analytics import (
    controls,
    deliveries,
    feed_quality,
    fetch_quality,
    restatements,
)
from gridposition.operators.position import daily_position
from gridposition.sources.landing import LandingZone
from gridposition.sources.workbooks import Workbooks
from gridposition.storage.scratch import new_scratch_path
from gridposition.storage.tables import Table


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, invalid rows, duplicates and lateness per energy feed and arrival date."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.feed_quality_by_day(landing.capacity, landing.commitments)


def record_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in market service responses to detect schema drift."""
    landing = LandingZone(spark, data_dir)
    return fetch_quality.detect_schema_drift(
        landing.commitment_replies, landing.price_replies
    )


def unmatched_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-days present in only one energy feed, which the report drops or cannot net."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.unmatched_plant_days(landing.capacity, landing.commitments)


def plant_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant codes that fail to match due to case or padding, with the energy affected."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.plant_code_variants(landing.capacity, landing.commitments)


def misdated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-days with a mistyped year, along with the date their energy belongs to."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.find_misdated_readings(landing.capacity, landing.commitments)


def capacity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no capacity data for a plant, with its commitments during each gap."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.capacity_gaps(landing.capacity, landing.commitments)


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings above 20 times their unit's median, which suggests a missing decimal point."""
    landing = LandingZone(spark, data_dir)
    return feed_quality.reading_spikes(landing.capacity, landing.commitments)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report day has exactly one price, to catch missing or duplicated amounts."""
    landing = LandingZone(spark, data_dir)
    return controls.price_coverage(landing.capacity, landing.prices)


def misleading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows whose buy/sell label does not match the energy position."""
    capacity_df, commitments_df, prices_df = LandingZone(spark, data_dir).feeds
    return controls.misleading_labels(
        daily_position(capacity_df, commitments_df), prices_df
    )


def energy_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input rows and kWh with the portfolio report, giving reasons for exclusions."""
    landing = LandingZone(spark, data_dir)
    return controls.energy_control_totals(landing.capacity, landing.commitments)


def portfolio_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check portfolios against the capacity feed for plants listed twice, unlisted or without data."""
    landing = LandingZone(spark, data_dir)
    return controls.portfolio_coverage(landing.capacity, landing.portfolios)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 20 short and 20 long plants per day for manual review."""
    return controls.draw_audit_sample(LandingZone(spark, data_dir).nets)


def latest_revision_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily positions from each reading's latest value to show the impact of duplicates."""
    landing = LandingZone(spark, data_dir)
    return restatements.latest_revision_position(landing.capacity, landing.commitments)


def repaired_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net positions before and after fixing plant codes, mistyped years and duplicates."""
    landing = LandingZone(spark, data_dir)
    return restatements.compute_repaired_position(landing.capacity, landing.commitments)


def commitment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each hourly commitment to support point-in-time queries."""
    history_df = restatements.build_commitment_history(
        LandingZone(spark, data_dir).commitments
    )
    return Table(spark, new_scratch_path(spark, "commitment-history")).replace(
        history_df
    )


def position_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions changed by rows arriving after the day began, and flag buy/sell reversals."""
    landing = LandingZone(spark, data_dir)
    return restatements.position_restatements(landing.capacity, landing.commitments)


def workbook_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plant-days that changed between revisions of a workbook."""
    return restatements.diff_workbook_revisions(
        Workbooks(LandingZone(spark, data_dir).workbooks)
    )


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a receipt with the outcome of each upload attempt, excluding access tokens."""
    receipts_df = deliveries.delivery_receipts(
        LandingZone(spark, data_dir).delivery_replies
    )
    return Table(spark, new_scratch_path(spark, "receipts")).replace(receipts_df)


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily reports that were due but never accepted and need to be resent."""
    landing = LandingZone(spark, data_dir)
    return deliveries.missed_deliveries(
        landing.capacity, landing.portfolios, landing.delivery_replies
    )
