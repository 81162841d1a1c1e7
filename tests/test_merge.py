from unittest import mock

from gridposition.jobs.merge import CurrentCommitments
from tests.support.costs import (
    NUM_READINGS,
    generate_hourly_readings,
    measure_shuffle_metric,
)


def test_load_and_merge_shuffle_commitments_at_daily_grain(spark, tmp_path):
    commitments = CurrentCommitments(spark, str(tmp_path))
    readings_df = generate_hourly_readings(spark)
    with mock.patch.object(
        commitments.table, "_write", wraps=commitments.table._write
    ) as write_spy:
        commitments.load(readings_df)
        result_df = commitments.merge(readings_df)
    loaded_df, merged_df = (call.args[0] for call in write_spy.call_args_list)
    assert result_df.groupBy("merge_action").count().collect() == [
        ("unchanged", NUM_READINGS)
    ]
    assert 0 < measure_shuffle_metric(loaded_df) < NUM_READINGS / 4
    assert (
        0
        < measure_shuffle_metric(merged_df, "shuffleBytesWritten")
        < 2 * 20 * NUM_READINGS
    )
