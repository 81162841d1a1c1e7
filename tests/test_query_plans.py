"""Check physical plans for the optimizations needed to scale to large inputs."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, date_from_unix_date, rand, when

from gridposition.analytics.restatements import build_commitment_history
from gridposition.operators.groups import join_null_safe
from gridposition.operators.prices import join_prices
from gridposition.plans import quality, reports, trading
from gridposition.sources.landing import LandingZone
from gridposition.streaming.totals import CurrentCapacityStream
from tests.support.builders import readings
from tests.support.settings import session_settings

TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_formatted_plan(df) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_trade_report_pushes_down_filters_and_avoids_python_udfs(spark, small_dir):
    plan = get_formatted_plan(reports.trade_report(spark, small_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert all(
        predicate in pushed_filters
        for predicate in ("In(codigo,", "In(codigo_planta,", "EqualTo(version,TXR)")
    )
    assert not re.search("ReadSchema: .*(unnamed_0|unidad|received_at)", plan)
    assert "Python" not in plan


def test_daily_position_shuffles_and_parses_once_per_feed(
    spark, like_a_cluster, small_dir
):
    plan = get_formatted_plan(reports.daily_position(spark, small_dir))
    assert (
        count_operators(plan, "Exchange")
        == plan.count("partial_sum")
        == plan.count("RLIKE")
        == 2
    )


def test_daily_position_avoids_broadcast_even_for_small_inputs(spark, small_dir):
    assert "Broadcast" not in get_formatted_plan(
        reports.daily_position(spark, small_dir)
    )


def test_price_join_adds_no_timestamp_filters_to_reading_scans(spark, small_dir):
    plan = get_formatted_plan(trading.plant_price_sensitivity(spark, small_dir))
    assert len(re.findall("Condition : .*timestamp_ntz", plan)) == 1


@pytest.mark.parametrize("query", [trading.top_daily_trades, quality.audit_sample])
def test_daily_top_n_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_formatted_plan(query(spark, small_dir))
    )


def test_commitment_history_scans_once_and_aggregates_before_shuffle(spark, small_dir):
    commitments_df = LandingZone(spark, small_dir).commitments
    status_tracker = spark.sparkContext.statusTracker()
    initial_job_ids = set(status_tracker.getJobIdsForGroup())
    plan = get_formatted_plan(build_commitment_history(commitments_df))
    assert set(status_tracker.getJobIdsForGroup()) <= initial_job_ids
    assert count_operators(plan, "Scan parquet") == 1
    assert plan.index("partial_max") < plan.index("Arguments: hashpartitioning")


@pytest.mark.parametrize(
    "query", [trading.surplus_carryover, quality.record_field_drift]
)
def test_row_level_processing_avoids_python_udfs(spark, small_dir, query):
    assert not re.search("Python|Arrow", get_formatted_plan(query(spark, small_dir)))


def test_capacity_batch_shuffles_only_affected_readings(spark, tmp_path):
    job = CurrentCapacityStream(spark, str(tmp_path))
    with mock.patch.object(job.totals, "replace_days") as mock_replace_days:
        job.update(readings(spark, [("A", None, "2024-07-01", 1)]), batch_id=0)
    plan = get_formatted_plan(mock_replace_days.call_args.args[0])
    assert plan.index("Join type: LeftSemi") < plan.index("partial_max(struct(")


@pytest.fixture
def hot_day(spark, like_a_cluster):
    """Yield a skewed DataFrame in which a third of the rows share one trade date."""
    day_offset = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("int")
    df = spark.range(30_000, numPartitions=8)
    with session_settings(spark, TINY_PARTITIONS_CONF):
        yield df.select(
            date_from_unix_date(day_offset).alias("trade_date"), rand(0).alias("kwh")
        )


def test_join_with_own_aggregate_splits_skewed_partition(hot_day):
    joined_df = join_null_safe(
        hot_day, hot_day.groupBy("trade_date").count(), ["trade_date"]
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_formatted_plan(joined_df)


def test_price_join_splits_skewed_partition_when_too_large_to_broadcast(spark, hot_day):
    ts = date_from_unix_date(col("id").cast("int")).cast("timestamp_ntz")
    joined_df = join_prices(
        hot_day, spark.range(1000).select(ts.alias("ts"), rand(0).alias("price"))
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_formatted_plan(joined_df)
