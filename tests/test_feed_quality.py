from gridposition.analytics.feed_quality import feed_quality_by_day
from gridposition.operators import groups
from tests.support.costs import (
    NUM_READINGS,
    generate_hourly_readings,
    measure_shuffle_metric,
)


def test_duplicate_count_shuffles_few_bytes_per_reading(spark):
    feed_df = generate_hourly_readings(spark)
    quality_df = feed_quality_by_day(
        feed_df.where("plant < 'P3'"), feed_df.where("plant >= 'P3'")
    )
    assert (
        0
        < measure_shuffle_metric(quality_df, "shuffleBytesWritten")
        < 15 * NUM_READINGS
    )


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", NUM_READINGS // 20)
    assert (
        groups.deal(
            generate_hourly_readings(spark), ["plant", "trade_date"]
        ).rdd.getNumPartitions()
        > 20
    )
