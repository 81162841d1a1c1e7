from datetime import datetime

from gridposition.analytics.restatements import build_commitment_history
from tests.support.builders import readings
from tests.support.compare import assert_same_rows
from tests.support.costs import (
    NUM_READINGS,
    generate_hourly_readings,
    measure_shuffle_metric,
)


def test_history_is_versioned_per_timestamp(spark):
    jul_1, jul_2, jul_3, jul_4 = (datetime(2024, 7, day) for day in (1, 2, 3, 4))
    ts_0100, ts_0200, ts_0130 = (
        datetime(2024, 7, 9, *time_parts) for time_parts in [(1,), (2,), (1, 30)]
    )
    rows = [
        (ts_0100, 5, jul_1),
        (ts_0100, 5, jul_3),
        (ts_0100, None, jul_4),
        (ts_0130, 9, jul_3),
    ]
    rows += [
        (ts_0200, None, jul_2),
        (ts_0200, None, jul_3),
        (ts_0200, -1, jul_4),
        (ts_0200, None, jul_4),
    ]
    history_df = build_commitment_history(
        readings(spark, [("A", None, str(ts), *row) for ts, *row in rows])
    )
    assert_same_rows(
        history_df.drop("plant", "unit"),
        [
            (ts_0100, 1, 5.0, jul_1, jul_4),
            (ts_0100, 2, None, jul_4, None),
            (ts_0130, 1, 9.0, jul_3, None),
            (ts_0200, 1, None, jul_2, jul_4),
            (ts_0200, 2, -1.0, jul_4, None),
        ],
    )


def test_history_aggregates_readings_by_day_before_shuffle(spark):
    assert (
        0
        < measure_shuffle_metric(
            build_commitment_history(generate_hourly_readings(spark))
        )
        < NUM_READINGS / 4
    )
