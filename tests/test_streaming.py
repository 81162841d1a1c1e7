"""Test that each streaming job recovers to the correct result after a mid-batch interruption."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridposition.sources import schemas
from gridposition.sources.landing import LandingZone
from gridposition.streaming import monitors, totals
from gridposition.streaming.replay import replay
from tests.support.builders import (
    make_arrow_table,
    july,
    readings,
    make_response_row,
    write_landing,
    make_xlsx,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.stops import stopped_before_commit


class Inbox:
    def __init__(self, folder):
        self._folder = folder
        self._numbers = count()

    def land(self, table, *rows):
        table_dir = self._folder / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"{next(self._numbers)}.parquet"
        )

    def run(self, job, stop_at=None):
        if stop_at:
            with stopped_before_commit(stop_at):
                job.start(str(self._folder)).awaitTermination()
        job.start(str(self._folder)).awaitTermination()
        return job.result()


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.mark.parametrize("stop_at", ["prices", "report"])
def test_late_rows_and_prices_update_fleet_report(spark, tmp_path, inbox, stop_at):
    job = totals.FleetReportStream(spark, str(tmp_path))
    inbox.land(schemas.CAPACITY_READINGS, ("A", None, "2024-07-01", 5e6, july(1, 0)))
    assert collect_rows(inbox.run(job)) == [
        ("A", july(1), 5e6, None, None, None, None, "Vender")
    ]

    inbox.land(schemas.COMMITMENTS, ("A", None, "2024-07-01", 7e6, july(30, 0)))
    inbox.land(
        schemas.SPOT_PRICES, *[("2024-07-01", "PPBOGReal", "TXR", 3, july(30, 0))] * 2
    )
    assert (
        collect_rows(inbox.run(job, stop_at))
        == [("A", july(1), 5e6, 7e6, -2e6, 3, -6, "Compra")] * 2
    )


def test_commitments_after_cutoff_are_written_to_late_rows_exactly_once(
    spark, tmp_path, inbox
):
    job = totals.DailyCommitmentsStream(spark, str(tmp_path))
    inbox.land(schemas.COMMITMENTS, ("A", None, "2024-07-01", 1, july(2, 23)))
    inbox.run(job)
    inbox.land(schemas.COMMITMENTS, ("A", None, "2024-07-01", 20, july(3, 0)))
    assert collect_rows(inbox.run(job, stop_at="totals")) == [
        ("A", july(1), 1, 1, 20, 1)
    ]
    assert collect_rows(job.late_rows.read()) == [
        ("A", None, july(1, 0), 20, july(3, 0))
    ]


def test_latest_revision_replaces_reading_regardless_of_batch_order(
    spark, tmp_path, inbox
):
    job = totals.CurrentCapacityStream(spark, str(tmp_path))
    units = [("A", "1"), ("A", "2"), ("B", None)]
    initial_rows = [
        (plant, unit, "2024-07-01", 10, july(2, 0)) for plant, unit in units
    ]
    inbox.land(schemas.CAPACITY_READINGS, *initial_rows)
    inbox.run(job)
    inbox.land(
        schemas.CAPACITY_READINGS,
        ("A", "1", "2024-07-01", 3, july(3, 0)),
        ("A", "2", "2024-07-01", 99, july(1, 0)),
    )
    assert sorted(collect_rows(inbox.run(job, stop_at="totals"))) == [
        ("A", july(1), 13, 2, 2, july(3, 0)),
        ("B", july(1), 10, 1, 0, july(2, 0)),
    ]


@pytest.mark.parametrize("stop_at", ["versions", "totals"])
def test_resent_workbook_retracts_omitted_days_unless_corrupt(
    spark, tmp_path, inbox, stop_at
):
    job = totals.WorkbookCapacityStream(spark, str(tmp_path))
    first_version = make_xlsx(
        [("A", None, "2024-07-01", 5), ("A", None, "2024-07-02", 5)]
    )
    inbox.land(schemas.CAPACITY_WORKBOOKS, (1, "a.xlsx", july(1, 0), first_version))
    assert inbox.run(job).count() == 2
    inbox.land(
        schemas.CAPACITY_WORKBOOKS,
        (2, "a.xlsx", july(2, 0), make_xlsx([("A", None, "2024-07-01", 8)])),
        (3, "a.xlsx", july(3, 0), b"<html>"),
    )
    assert collect_rows(inbox.run(job, stop_at)) == [("A", july(1), 8, 1, 1)]
    assert collect_rows(job.unreadable.read().select("workbook_id", "fault")) == [
        (3, "not_xlsx")
    ]


@pytest.mark.parametrize("stop_at", ["alerts", "committed"])
def test_overcommit_alert_is_emitted_once_and_never_retracted(
    spark, tmp_path, inbox, stop_at
):
    job = monitors.OvercommitAlerts(spark, str(tmp_path))
    job.set_capacity(readings(spark, [("A", None, "2024-07-09", 10)]))

    def land_commitments(*arrivals):
        inbox.land(
            schemas.COMMITMENTS,
            *(("A", None, "2024-07-09", kwh, july(8, hour)) for hour, kwh in arrivals),
        )

    land_commitments((1, 50), (1, -44))
    assert collect_rows(inbox.run(job)) == []
    land_commitments((2, 4), (3, 1), (4, -9))
    alert = ("A", july(9), july(8, 3), 11, 10)
    assert collect_rows(inbox.run(job, stop_at)) == [alert]
    land_commitments((5, 100))
    assert collect_rows(inbox.run(job)) == [alert]


@pytest.mark.parametrize("stop_at", ["last_seen", "open_silences"])
def test_inactivity_period_is_stored_while_open_and_closed_by_next_reading(
    spark, tmp_path, inbox, stop_at
):
    job = monitors.PlantInactivityAlerts(spark, str(tmp_path))

    def land_readings(*arrivals):
        inbox.land(
            schemas.CAPACITY_READINGS,
            *((plant, None, None, None, ts) for plant, ts in arrivals),
        )

    land_readings(("A", july(1, 0)), ("B", july(1, 1)), (None, july(2, 13)))
    assert collect_rows(inbox.run(job)) == [("A", july(1, 0), None, 37)]
    land_readings(("A", july(2, 14)))
    expected = [("A", july(1, 0), july(2, 14), 38.0), ("B", july(1, 1), None, 37.0)]
    assert_same_rows(inbox.run(job, stop_at), expected)


def test_inactivity_alerts_reject_out_of_order_rows(spark, tmp_path, inbox):
    job = monitors.PlantInactivityAlerts(spark, str(tmp_path))
    for _ in range(2):
        inbox.land(schemas.CAPACITY_READINGS, ("A", None, None, None, july(4, 0)))
        inbox.run(job)
    inbox.land(schemas.CAPACITY_READINGS, ("A", None, None, None, july(1, 12)))
    with pytest.raises(
        StreamingQueryException, match="2024-07-01 12:00:00 landed out of order"
    ):
        inbox.run(job)
    assert collect_rows(job.result()) == []


def test_overcommit_alerts_reject_same_arrival_time_across_batches(
    spark, tmp_path, inbox
):
    job = monitors.OvercommitAlerts(spark, str(tmp_path))
    job.set_capacity(readings(spark, [("A", None, "2024-07-09", 10)]))
    row = ("A", None, "2024-07-09", 6, july(8, 1))
    inbox.land(schemas.COMMITMENTS, row)
    inbox.run(job)
    inbox.land(schemas.COMMITMENTS, row)
    with pytest.raises(StreamingQueryException, match="landed out of order"):
        inbox.run(job)
    assert collect_rows(job.result()) == []


def test_fetch_health_preserves_window_state_across_batches(spark, tmp_path, inbox):
    job = monitors.FetchHealthMonitor(spark, str(tmp_path))
    inbox.land(
        schemas.COMMITMENT_RESPONSES,
        make_response_row(1, 1, "{}", fetched_at=july(9, 5)),
    )
    inbox.run(job)
    inbox.land(
        schemas.COMMITMENT_RESPONSES,
        make_response_row(2, 1, "", 503, fetched_at=datetime(2024, 7, 9, 6, 59)),
    )
    rates_df = (
        inbox.run(job, stop_at="periods").orderBy("period_start").select("failure_rate")
    )
    assert collect_rows(rates_df) == [(0,), *[(0.5,)] * 5, (1,)]


def test_lost_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path, inbox):
    job = totals.DailyCommitmentsStream(spark, str(tmp_path))
    job.totals.replace(job.totals.read(), batch=7)
    inbox.land(schemas.COMMITMENTS, ("A", None, "2024-07-01", 1, july(1, 0)))
    with pytest.raises(StreamingQueryException, match="checkpoint has been lost"):
        inbox.run(job)


@pytest.mark.parametrize("batches", [1, 5])
def test_replay_result_is_independent_of_batch_count(spark, odd_dir, tmp_path, batches):
    job = monitors.PlantInactivityAlerts(spark, str(tmp_path))
    result_df = replay(job, LandingZone(spark, odd_dir), batches)
    assert job.last_seen.mark("batch") == batches - 1
    assert_matches_sql(result_df, "stream_silent_plants", odd_dir)


def test_replay_handles_max_timestamp(spark, tmp_path):
    arrival_times = [july(1, 0), july(1, 1), july(1, 2), datetime.max]
    rows = [
        ("A", None, "2024-07-01", 5, arrival_time) for arrival_time in arrival_times
    ]
    landing = LandingZone(spark, write_landing(tmp_path / "landing", commitments=rows))
    job = totals.DailyCommitmentsStream(spark, str(tmp_path))
    assert collect_rows(replay(job, landing, batches=2)) == [
        ("A", july(1), 15, 3, 5, 1)
    ]
