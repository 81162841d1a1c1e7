"""Approximate statistics using mergeable sketches, whose size does not grow with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from gridposition.functions.times import hours_between, start_of_day, start_of_month
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.position import union_feeds


def estimate_commitment_quantiles(
    commitments: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate each plant's p50, p90 and p99 commitment, within a rank error of ``1/accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx("kwh", [pct / 100 for pct in percentiles], accuracy)
    return (
        commitments.na.drop(subset=["plant", "kwh"])
        .groupBy("plant")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{pct}_kwh")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def estimate_arrival_delay(
    capacity: DataFrame, commitments: DataFrame, accuracy: int = 2500
) -> DataFrame:
    """Estimate p50, p95 and p99 arrival delay per feed and day, in hours from the start of day."""
    percentiles = (50, 95, 99)
    arrival_quantiles = percentile_approx(
        "received_at", [pct / 100 for pct in percentiles], accuracy
    )
    day_start = start_of_day(col("trade_date"))
    return (
        union_feeds(capacity=capacity, commitments=commitments)
        .where(col("trade_date").isNotNull())
        .groupBy("feed", "trade_date")
        .agg(
            count("*").alias("row_count"),
            *(
                hours_between(day_start, arrival_quantiles[index]).alias(
                    f"p{pct}_hours"
                )
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def estimate_active_units(commitments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the distinct count of dispatched units per day, month and overall, within about 1%.

    Builds one HyperLogLog sketch per day and merges them for the longer periods. Only sketches are
    shuffled, regardless of unit cardinality.
    """
    unit_hash = xxhash64("plant", "unit", isnull("unit"))
    daily_sketches = (
        filter_with_plant_and_date(commitments)
        .where(col("kwh") > 0)
        .groupBy("trade_date")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(unit_hash, lg_config_k).alias("units"),
        )
    )
    day = col("trade_date")
    period_starts = {
        "day": day,
        "month": start_of_month(day),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    # The estimate of an unmerged sketch depends on input order. Union the sketch with itself so
    # that the estimate depends only on the set of units.
    merged_sketch = hll_union_agg("units")
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return (
        daily_sketches.select(inline(array(*periods)), "rows", "units")
        .groupBy("grain", "period_start")
        .agg(F.sum("rows").alias("row_count"), estimate.alias("active_units"))
    )
