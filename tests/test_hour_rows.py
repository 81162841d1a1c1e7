import random
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridposition.analytics.restatements import latest_revision_position
from gridposition.operators import groups
from gridposition.operators.hour_rows import unpack_hours
from gridposition.operators.revisions import (
    SLOT_KEYS,
    UNIT_KEYS,
    get_latest_hour_rows,
    latest_values,
)
from tests.support.builders import readings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.costs import (
    DAYS,
    PLANTS,
    NUM_READINGS,
    generate_hourly_readings,
    measure_shuffle_metric,
)


def test_hour_rows_keep_latest_value_for_each_timestamp(spark):
    days = ["0001-01-02", "1969-12-31", "2024-09-08"]
    times = ["00:00:00", "00:30:00", "12:00:01", "23:00:00", "23:59:59"]
    column_values = [
        ["A"],
        [None, "U1"],
        [f"{day} {time}" for day in days for time in times],
        [None, float("nan"), -5.0, 0.0, 7.0],
        [datetime(2024, 7, day) for day in (1, 2, 3)],
    ]
    random_choice = random.Random(0).choice
    df = readings(spark, [tuple(map(random_choice, column_values)) for _ in range(120)])
    df = df.withColumn(
        "received_at", when(F.day("received_at") < 3, col("received_at"))
    )
    expected = collect_rows(latest_values(df, SLOT_KEYS, "kwh").drop("received_at"))
    assert_same_rows(unpack_hours(get_latest_hour_rows(df, UNIT_KEYS)), expected)


def test_latest_revision_position_aggregates_by_day_before_shuffle(spark):
    readings_df = generate_hourly_readings(spark)
    assert (
        0
        < measure_shuffle_metric(latest_revision_position(readings_df, readings_df))
        < NUM_READINGS / 2
    )


def test_latest_hour_rows_use_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", NUM_READINGS // 30)
    partition_ids_df = get_latest_hour_rows(
        generate_hourly_readings(spark), UNIT_KEYS
    ).selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        row_count for _, row_count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == PLANTS * DAYS
    assert max(partition_sizes) < PLANTS * DAYS / 12
