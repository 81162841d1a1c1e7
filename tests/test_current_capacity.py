from unittest import mock

from gridposition.operators import groups
from gridposition.streaming import totals
from tests.support.costs import DAYS, PLANTS, NUM_READINGS, generate_hourly_readings


def test_large_batch_is_deduplicated_in_partitions_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", NUM_READINGS // 30, raising=False)
    job = totals.CurrentCapacityStream(spark, str(tmp_path))
    with mock.patch.object(
        totals, "latest_values", wraps=totals.latest_values
    ) as latest_values_spy:
        job.update(generate_hourly_readings(spark), batch_id=0)
    partition_ids_df = latest_values_spy.call_args.args[0].selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )
        < NUM_READINGS / 12
    )
    assert job.result().groupBy("readings").count().collect() == [(24, PLANTS * DAYS)]
