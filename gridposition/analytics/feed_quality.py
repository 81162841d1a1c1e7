"""Data quality checks that catch energy feed errors before they cause incorrect trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lit,
    when,
)

from gridposition.functions.quantities import total
from gridposition.market import CAPACITY, COMMITMENTS
from gridposition.operators.calendar import day_window, with_day_number
from gridposition.operators.groups import deal, join_null_safe
from gridposition.operators.medians import (
    compute_exact_medians,
    compute_median_brackets,
)
from gridposition.operators.position import (
    PLANT_DAY_KEYS,
    union_energy_feeds,
    daily_balances,
    union_feeds,
)
from gridposition.operators.repair import (
    normalize_plant_code,
    corrected_date,
    year_offset,
)
from gridposition.storage.scratch import checkpoint, checkpoint_to_parquet


def feed_quality_by_day(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Count total, invalid, late and exact duplicate rows per feed and arrival date.

    A jump in any count indicates an upstream change. A row is late if it arrives after its trade
    date has ended, and a single row can fail multiple checks.
    """
    arrival_date = col("received_at").cast("date")
    failure_conditions = {
        "no_plant": col("plant").isNull() | (col("plant") == ""),
        "no_time": col("trade_date").isNull(),
        "no_kwh": col("kwh").isNull(),
        "negative_kwh": col("kwh") < 0,
        "late_rows": col("trade_date") < arrival_date,
    }
    return (
        union_feeds(
            capacity=_count_duplicates(capacity),
            commitments=_count_duplicates(commitments),
        )
        .groupBy("feed", arrival_date.alias("arrival_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                total("copies", where=condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )


def _count_duplicates(readings: DataFrame) -> DataFrame:
    """Return the distinct readings, with the occurrence count of each in ``copies``.

    Duplicates are rare, so partial aggregation before the shuffle saves little. Rows that arrived
    together for the same unit and day differ by only a few bytes and compress much better when
    they are colocated.
    """
    partition_keys = ["plant", "unit", "trade_date", "received_at"]
    repartitioned = deal(
        readings.select(*partition_keys, "kwh", "time_text"), partition_keys
    )
    return repartitioned.groupBy(repartitioned.columns).agg(count("*").alias("copies"))


def unmatched_plant_days(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return plant-days present in only one feed, with that feed's row count and kWh.

    Rows whose ``missing_feed`` is capacity matter most, because the report silently drops them.
    """
    capacity_rows = col("capacity_rows")
    return (
        union_energy_feeds(capacity, commitments)
        .groupBy(PLANT_DAY_KEYS)
        .agg(
            count_if(col("feed") == CAPACITY).alias("capacity_rows"),
            count("*").alias("row_count"),
            total("kwh").alias("kwh"),
        )
        .where((capacity_rows == 0) | (capacity_rows == col("row_count")))
        .select(
            *PLANT_DAY_KEYS,
            when(capacity_rows == 0, CAPACITY)
            .otherwise(COMMITMENTS)
            .alias("missing_feed"),
            "row_count",
            "kwh",
        )
    )


def plant_code_variants(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return plant codes that differ from their normalized form by case or padding, with their kWh.

    The report treats each such ``raw_code`` as a separate plant. ``known_plant`` is true if the
    normalized code appears in either feed, in which case the variant is almost certainly a typo.
    """
    code_stats = checkpoint(
        union_feeds(capacity=capacity, commitments=commitments)
        .where(col("plant").isNotNull())
        .groupBy("feed", col("plant").alias("raw_code"))
        .agg(
            count("*").alias("row_count"),
            total("kwh").alias("kwh"),
            count_distinct("trade_date").alias("day_count"),
        )
        .withColumn("plant", normalize_plant_code("raw_code"))
    )
    is_normalized = col("raw_code") == col("plant")
    known_plants = (
        code_stats.where(is_normalized)
        .select("plant", lit(True).alias("is_known"))
        .distinct()
    )
    return join_null_safe(
        code_stats.where(~is_normalized), known_plants, ["plant"], "left"
    ).select(
        "feed",
        "raw_code",
        "plant",
        isnotnull("is_known").alias("known_plant"),
        "row_count",
        "kwh",
        "day_count",
    )


def find_misdated_readings(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return plant-days dated over half a year from their arrival, indicating a mistyped year.

    Their energy is missing from ``likely_date``, and misdated capacity readings also add a
    spurious, untradable day to the report.
    """
    return (
        union_energy_feeds(capacity, commitments)
        .where(year_offset() != 0)
        .groupBy("feed", *PLANT_DAY_KEYS, corrected_date().alias("likely_date"))
        .agg(count("*").alias("row_count"), total("kwh").alias("kwh"))
    )


def capacity_gaps(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return gaps in each plant's daily capacity data, with the energy committed during each gap.

    That energy was owed but appears in no report. Days before a plant's first capacity reading
    or after its last (not yet opened, or closed) do not count as gaps.
    """
    is_missing = col("capacity_kwh").isNull()
    capacity_date = when(~is_missing, col("trade_date"))
    preceding_window = day_window("plant").rowsBetween(Window.unboundedPreceding, -1)
    # Each group covers the days after one capacity date, up to and including the next one.
    return (
        with_day_number(daily_balances(capacity, commitments))
        .withColumn("last_present", F.max(capacity_date).over(preceding_window))
        .groupBy("plant", "last_present")
        .agg(
            F.max(capacity_date).alias("next_present"),
            count_if(is_missing).cast("int").alias("committed_days"),
            total("commitment_kwh", where=is_missing).alias("committed_kwh"),
        )
        .select(
            "plant",
            date_add("last_present", 1).alias("gap_start"),
            date_sub("next_present", 1).alias("gap_end"),
            (datediff("next_present", "last_present") - 1).alias("gap_days"),
            "committed_days",
            "committed_kwh",
        )
        .where(col("gap_days") > 0)
    )


def reading_spikes(
    capacity: DataFrame, commitments: DataFrame, factor: float = 20
) -> DataFrame:
    """Return readings above ``factor`` times the exact median of their unit's positive readings.

    A missing decimal point in one hourly reading can reverse a day's trade. The first pass bounds
    each median and prunes units whose maximum is too low to be a spike. The second pass keeps only
    the readings needed for the result: those within the bounds and those that may be spikes.
    """
    unit_keys = ["feed", "plant", "unit"]
    kwh = col("kwh")
    readings = (
        union_energy_feeds(capacity, commitments)
        .where(kwh > 0)
        .select(*unit_keys, "ts", kwh)
    )
    lower_bound = col("low")
    is_possible_spike = kwh > factor * col("low")
    median_bounds = compute_median_brackets(readings, unit_keys, "kwh").where(
        col("peak") > factor * lower_bound
    )
    candidates = checkpoint(
        join_null_safe(
            readings, checkpoint_to_parquet(median_bounds, "brackets"), unit_keys
        ).where(is_possible_spike | kwh.between(lower_bound, col("high")))
    )
    return (
        join_null_safe(
            candidates.where(is_possible_spike),
            compute_exact_medians(candidates, unit_keys, "kwh"),
            unit_keys,
        )
        .where(kwh > factor * col("median"))
        .select(*unit_keys, "ts", kwh, col("median").alias("median_kwh"))
    )
