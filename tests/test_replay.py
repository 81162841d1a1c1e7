from datetime import datetime
from unittest import mock

from pyspark.sql import DataFrameWriter

from gridposition.sources.landing import LandingZone
from gridposition.streaming.monitors import PlantInactivityAlerts
from gridposition.streaming.replay import replay
from tests.support.builders import write_landing


def test_replay_splits_history_into_periods_without_partitioned_write(spark, tmp_path):
    rows = [("A", None, "2024-07-01", 1.0, datetime(2024, 7, day)) for day in (1, 1, 5)]
    landing = LandingZone(
        spark, write_landing(tmp_path / "landing", capacity_readings=rows)
    )
    job = PlantInactivityAlerts(spark, str(tmp_path / "job"))
    with (
        mock.patch.object(job, "start"),
        mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError),
    ):
        replay(job, landing)
    period_paths = sorted((tmp_path / "job/inbox/capacity_readings").iterdir())
    batches = (spark.read.parquet(str(path)).collect() for path in period_paths)
    assert [[row.received_at.day for row in batch] for batch in batches] == [
        [1, 1],
        [5],
    ]
