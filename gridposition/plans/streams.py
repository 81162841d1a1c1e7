"""Replay landed data through the streaming jobs in batches, restarting before each batch."""

from pyspark.sql import DataFrame, SparkSession

from gridposition.sources.landing import LandingZone
from gridposition.storage.scratch import new_scratch_path
from gridposition.streaming import monitors, totals
from gridposition.streaming.replay import replay


def stream_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fleet report incrementally as capacity, commitments and prices arrive."""
    job = totals.FleetReportStream(spark, new_scratch_path(spark, "fleet-stream"))
    return replay(job, LandingZone(spark, data_dir))


def stream_daily_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily commitments, counting rows that arrive after the day's cutoff separately."""
    job = totals.DailyCommitmentsStream(
        spark, new_scratch_path(spark, "commitment-stream")
    )
    return replay(job, LandingZone(spark, data_dir))


def stream_current_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily capacity totals as resent and revised readings replace earlier ones."""
    job = totals.CurrentCapacityStream(
        spark, new_scratch_path(spark, "capacity-stream")
    )
    return replay(job, LandingZone(spark, data_dir))


def stream_workbook_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode workbooks as they arrive and aggregate daily capacity."""
    job = totals.WorkbookCapacityStream(
        spark, new_scratch_path(spark, "workbook-stream")
    )
    return replay(job, LandingZone(spark, data_dir))


def stream_overcommit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each plant-day whose cumulative commitments exceed its capacity."""
    landing = LandingZone(spark, data_dir)
    job = monitors.OvercommitAlerts(spark, new_scratch_path(spark, "overcommit-alerts"))
    job.set_capacity(landing.capacity)
    return replay(job, landing)


def stream_silent_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a plant sends no capacity data for over 36 hours, and when it resumes."""
    job = monitors.PlantInactivityAlerts(
        spark, new_scratch_path(spark, "silent-plants")
    )
    return replay(job, LandingZone(spark, data_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market service's failure rate over six-hour sliding windows."""
    job = monitors.FetchHealthMonitor(spark, new_scratch_path(spark, "fetch-health"))
    return replay(job, LandingZone(spark, data_dir))
