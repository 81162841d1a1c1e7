from unittest import mock

from gridposition.models import imputation
from gridposition.operators import groups
from tests.support.costs import PLANTS, NUM_READINGS, generate_hourly_readings


def test_slot_aggregation_uses_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", NUM_READINGS // 20, raising=False)
    with mock.patch.object(imputation, "_slots", wraps=imputation._slots) as slots_spy:
        assert (
            imputation.impute_missing_capacity(generate_hourly_readings(spark)).count()
            == PLANTS
        )
    partition_ids_df = slots_spy.call_args.args[0].selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        max(
            row_count
            for _, row_count in partition_ids_df.groupBy("task").count().collect()
        )
        < NUM_READINGS / 10
    )
