from gridposition.analytics.restatements import compute_repaired_position
from tests.support.costs import (
    NUM_READINGS,
    generate_hourly_readings,
    measure_shuffle_metric,
)


def test_repaired_position_aggregates_by_day_before_shuffle(spark):
    readings_df = generate_hourly_readings(spark)
    assert (
        0
        < measure_shuffle_metric(compute_repaired_position(readings_df, readings_df))
        < NUM_READINGS / 2
    )


def test_repaired_position_does_not_shuffle_per_hour_arrival_times(
    spark, like_a_cluster
):
    readings_df = generate_hourly_readings(spark)
    # Each 8-byte kWh value is shuffled twice; keys and daily sums must fit in the remaining budget.
    assert (
        0
        < measure_shuffle_metric(
            compute_repaired_position(readings_df, readings_df), "dataSize"
        )
        < 2 * NUM_READINGS * 28
    )
