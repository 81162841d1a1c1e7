"""Audit controls that detect omitted, duplicated or mislabeled report rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from gridposition.functions.money import operation_label
from gridposition.functions.quantities import or_zero, total
from gridposition.market import CAPACITY, PORTFOLIO, SELL, SPOT_PRICE, PriceSeries
from gridposition.operators.groups import top_n_per_group
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.operators.portfolios import get_trader_plants
from gridposition.operators.position import PLANT_DAY_KEYS, union_feeds
from gridposition.operators.prices import (
    is_midnight,
    filter_price_series,
    broadcast_join_on_date,
    join_prices,
)
from gridposition.storage.scratch import checkpoint


def price_coverage(
    capacity: DataFrame, prices: DataFrame, series: PriceSeries = SPOT_PRICE
) -> DataFrame:
    """Check that each report day has exactly one price and compute its expected row count.

    Days with a ``verdict`` of ``absent`` or ``no_value`` have no amounts in the report. On
    ``repeated`` or ``conflicting`` days, the price join fans out to one row per plant and price.
    """
    price_stats = (
        filter_price_series(prices, series)
        .groupBy("trade_date")
        .agg(
            count_if(is_midnight()).alias("midnight_rows"),
            count_distinct(when(is_midnight(), col("price"))).alias("distinct_prices"),
            count_if(~is_midnight()).alias("off_midnight_rows"),
        )
    )
    midnight_rows = col("midnight_rows")
    distinct_prices = col("distinct_prices")
    status = (
        when(midnight_rows == 0, "absent")
        .when(distinct_prices == 0, "no_value")
        .when(distinct_prices > 1, "conflicting")
        .when(midnight_rows > 1, "repeated")
        .otherwise("ok")
    )
    report_days = (
        filter_with_plant_and_date(capacity)
        .groupBy("trade_date")
        .agg(count_distinct("plant").alias("plants"))
    )
    return (
        broadcast_join_on_date(report_days, price_stats)
        .na.fill(0)
        .withColumn("verdict", status)
        .withColumn("report_rows", col("plants") * greatest(midnight_rows, lit(1)))
    )


def misleading_labels(
    position: DataFrame, prices: DataFrame, series: PriceSeries = SPOT_PRICE
) -> DataFrame:
    """Return report rows whose operation label does not match the net position, with a ``reason``.

    The label is derived from the sign of the amount rather than the net. A deficit is therefore
    labeled as a sale when its price is null or zero, and a negative price inverts every label.
    """
    net, price = col("net_kwh"), col("price")
    reason = (
        when(net.isNull(), "no_commitment")
        .when(net == 0, "nothing_to_trade")
        .when((net < 0) & price.isNull(), "unpriced_deficit")
        .when((net < 0) & (price == 0), "zero_price_deficit")
        .when(price < 0, "negative_price")
    )
    return (
        join_prices(position, filter_price_series(prices, series))
        .select(*PLANT_DAY_KEYS, net, price)
        .withColumns(
            {"operation": operation_label(net * price, unknown=SELL), "reason": reason}
        )
        .where(col("reason").isNotNull())
    )


def energy_control_totals(
    capacity: DataFrame, commitments: DataFrame, plants: Sequence[str] = PORTFOLIO
) -> DataFrame:
    """Aggregate input row counts and kWh by feed and outcome.

    The ``fate`` column is either ``reported`` or the first matching exclusion reason. Row counts
    sum to each feed's total, so an auditor can reconcile the report with its inputs.
    """
    drop_reason = (
        when(col("plant").isNull(), "no_plant")
        .when(~col("plant").isin(list(plants)), "outside_portfolio")
        .when(col("trade_date").isNull(), "no_time")
    )
    # Null out the plant and date of excluded rows so they collapse in the first aggregation.
    masked_keys = [
        when(isnull("dropped_for"), col(name)).alias(name) for name in PLANT_DAY_KEYS
    ]
    has_capacity = bool_or(col("feed") == CAPACITY).over(
        Window.partitionBy(PLANT_DAY_KEYS)
    )
    outcome = coalesce(
        "dropped_for", when(has_capacity, "reported").otherwise("no_capacity_day")
    )
    return (
        union_feeds(capacity=capacity, commitments=commitments)
        .withColumn("dropped_for", drop_reason)
        .groupBy("feed", "dropped_for", *masked_keys)
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("kwh")).alias("missing_rows"),
            total("kwh").alias("kwh"),
        )
        .withColumn("fate", outcome)
        .groupBy("feed", "fate")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "missing_rows", "kwh"))
        )
    )


def portfolio_coverage(capacity: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Check that each plant belongs to exactly one trader's portfolio and has capacity data.

    The ``verdict`` is ``unassigned`` if the plant has no trader, ``silent`` if it has no days with
    capacity readings, ``shared`` if it has multiple traders, and ``ok`` otherwise.
    """
    trader_counts = (
        get_trader_plants(portfolios).groupBy("plant").agg(count("*").alias("traders"))
    )
    capacity_stats = (
        capacity.where(col("plant").isNotNull())
        .groupBy("plant")
        .agg(
            count_distinct("trade_date").alias("capacity_days"),
            F.max("trade_date").alias("last_capacity_date"),
        )
    )
    status = (
        when(col("traders") == 0, "unassigned")
        .when(col("capacity_days") == 0, "silent")
        .when(col("traders") > 1, "shared")
        .otherwise("ok")
    )
    return (
        trader_counts.join(capacity_stats, "plant", "full")
        .withColumns({name: or_zero(name) for name in ("traders", "capacity_days")})
        .withColumn("verdict", status)
    )


def draw_audit_sample(
    nets: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of each day's deficit and non-deficit plants for manual review.

    Sampling is uniform within each stratum and hash-based, so it is deterministic for a given
    seed. ``weight`` is the number of plants that each sampled plant represents.
    """
    stratum_keys = ["trade_date", "side"]
    side = when(col("net_kwh") < 0, "deficit").otherwise("surplus")
    population = checkpoint(nets.select(*PLANT_DAY_KEYS, "net_kwh", side.alias("side")))
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), "trade_date", "plant")
    sample = top_n_per_group(
        population, stratum_keys, [sample_hash, "plant"], per_stratum
    )
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        row_number()
        .over(Window.partitionBy(stratum_keys).orderBy("plant"))
        .alias("draw_no"),
        "plant",
        "net_kwh",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias("weight"),
    )
