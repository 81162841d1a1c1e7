"""Helpers and synthetic readings for measuring a query's shuffle volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, format_string

from gridposition.functions.times import start_of_day, time_literal
from gridposition.operators.normalize import normalize_feed

PLANTS, DAYS = 50, 8
NUM_READINGS = PLANTS * DAYS * 24


def generate_hourly_readings(spark: SparkSession) -> DataFrame:
    """Generate synthetic hourly readings for ``PLANTS`` plants over ``DAYS`` days."""
    hour_offset = col("id") % (DAYS * 24) * expr("INTERVAL 1 HOUR")
    return normalize_feed(
        spark.range(NUM_READINGS, numPartitions=2).select(
            format_string("P%d", floor(col("id") / (DAYS * 24))).alias("plant"),
            format_string("U%d", floor(col("id") / (DAYS * 24)) % 3).alias("unit"),
            (time_literal("2024-07-01") + hour_offset)
            .cast("string")
            .alias("time_text"),
            (col("id") % 97 * 100).cast("double").alias("kwh"),
            start_of_day((time_literal("2024-06-30") + hour_offset).cast("date")).alias(
                "received_at"
            ),
        )
    )


def measure_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute ``df`` and sum ``metric`` over all shuffles in its physical plan."""

    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.metrics().contains(metric)
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())
