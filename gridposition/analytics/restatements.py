"""Impact analysis for resent, revised and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    last,
    lit,
    nullif,
    when,
)

from gridposition.functions.quantities import differs, total
from gridposition.functions.times import start_of_day
from gridposition.market import CAPACITY, COMMITMENTS
from gridposition.operators.groups import with_row_numbers, with_shifted_values
from gridposition.operators.hour_rows import (
    HOUR_COLUMNS,
    pack_hours,
    sum_hour_columns,
    unpack_hours,
)
from gridposition.operators.normalize import filter_with_plant_and_date, truncate_to_day
from gridposition.operators.position import (
    PLANT_DAY_KEYS,
    union_energy_feeds,
    daily_nets,
    sum_feed_kwh,
    position_from_balances,
)
from gridposition.operators.repair import repair_readings
from gridposition.operators.report import REPORT_COLUMNS
from gridposition.operators.revisions import SLOT_KEYS, UNIT_KEYS, get_latest_hour_rows
from gridposition.sources.workbooks import Workbooks


def latest_revision_position(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Compute the position from each reading's latest revision, alongside the net over all rows.

    The report does not deduplicate resends or revisions. The difference between ``net_kwh`` and
    ``plain_net_kwh`` is the contribution of those ``superseded_rows``.
    """
    latest_row_count = sum(isnotnull(hour_col).cast("int") for hour_col in HOUR_COLUMNS)

    def deduplicate_feed(feed: DataFrame) -> DataFrame:
        return get_latest_hour_rows(
            feed, UNIT_KEYS, all_kwh=total("kwh"), all_rows=count("*")
        ).select(
            "plant",
            col("start").alias("ts"),
            sum_hour_columns().alias("kwh"),
            "all_kwh",
            (col("all_rows") - latest_row_count).alias("superseded_rows"),
        )

    # Deduplicate each feed before the union so that no task holds the hour rows of both feeds.
    unit_days = union_energy_feeds(
        deduplicate_feed(capacity), deduplicate_feed(commitments)
    )
    signed_kwh = when(col("feed") == CAPACITY, col("all_kwh")).otherwise(
        -col("all_kwh")
    )
    balances = (
        truncate_to_day(unit_days)
        .groupBy(PLANT_DAY_KEYS)
        .agg(
            sum_feed_kwh(CAPACITY).alias("capacity_kwh"),
            sum_feed_kwh(COMMITMENTS).alias("commitment_kwh"),
            F.sum(signed_kwh).alias("plain_net_kwh"),
            F.sum("superseded_rows").alias("superseded_rows"),
        )
    )
    return position_from_balances(balances).select(
        *PLANT_DAY_KEYS,
        "capacity_kwh",
        "commitment_kwh",
        "net_kwh",
        when(isnotnull("net_kwh"), col("plain_net_kwh")).alias("plain_net_kwh"),
        "superseded_rows",
    )


def compute_repaired_position(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return the plant-days whose net position changes if feeds are repaired before aggregation.

    Repairing normalizes codes, corrects mistyped years and keeps each reading's latest value.
    The reported or repaired net is null if that version lacks the plant-day in either feed.
    ``side_flipped`` flags trades whose buy/sell side was reversed by the data errors.
    """
    reported_net = col("reported_net_kwh")
    repaired_net = col("repaired_net_kwh")
    reported_position = daily_nets(capacity, commitments)
    repaired_position = latest_revision_position(
        repair_readings(capacity), repair_readings(commitments)
    )

    def select_net(position: DataFrame, alias: str) -> DataFrame:
        return position.select(*PLANT_DAY_KEYS, col("net_kwh").alias(alias)).na.drop()

    return (
        select_net(reported_position, "reported_net_kwh")
        .join(select_net(repaired_position, "repaired_net_kwh"), PLANT_DAY_KEYS, "full")
        .where(differs(reported_net, repaired_net))
        .withColumn("side_flipped", (reported_net < 0) != (repaired_net < 0))
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the row-level changes between two report versions, to send out as corrections.

    Each row is marked ``withdrawn`` or ``issued``, with the number of occurrences in ``copies``.
    Unchanged rows are omitted.
    """
    count_delta = col("balance")
    return (
        before.select(*REPORT_COLUMNS, lit(-1).alias("sign"))
        .union(after.select(*REPORT_COLUMNS, lit(1)))
        .groupBy(REPORT_COLUMNS)
        .agg(F.sum("sign").alias("balance"))
        .where(count_delta != 0)
        .select(
            when(count_delta < 0, "withdrawn").otherwise("issued").alias("change"),
            *REPORT_COLUMNS,
            F.abs(count_delta).alias("copies"),
        )
    )


def position_restatements(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Return the plant-days whose final net position differs from its value at the start of day.

    The early net is what a trader could act on, and is null unless both feeds arrived on time.
    ``side_flipped`` flags trades whose buy/sell side was reversed by the ``late_rows``.
    """
    is_early = col("received_at") < start_of_day(col("trade_date"))
    early_net = col("early_net_kwh")
    final_net = col("final_net_kwh")

    def sum_net_kwh(condition: Column | None = None) -> Column:
        return sum_feed_kwh(CAPACITY, condition) - sum_feed_kwh(COMMITMENTS, condition)

    return (
        union_energy_feeds(capacity, commitments)
        .withColumn("is_early", is_early)
        .groupBy(PLANT_DAY_KEYS)
        .agg(
            sum_net_kwh(col("is_early")).alias("early_net_kwh"),
            sum_net_kwh().alias("final_net_kwh"),
            count_if(~col("is_early")).alias("late_rows"),
        )
        .where(final_net.isNotNull() & differs(early_net, final_net))
        .withColumn("side_flipped", (early_net < 0) != (final_net < 0))
    )


def build_commitment_history(commitments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of hourly commitments, with each value's validity period.

    This supports point-in-time audits of past reports. Resending the current value does not create
    a new version. Rows with the same arrival time are deduplicated to their highest value before
    the shuffle. A day's hours are packed into one row for the shuffle and sort, so each window
    partition holds only the distinct arrivals for one unit-day.
    """
    unit_day_window = Window.partitionBy(*UNIT_KEYS, "start")
    earlier_window = unit_day_window.orderBy("received_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_window = unit_day_window.orderBy(desc("received_at")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def null_if_unchanged(hour_col: str) -> Column:
        return nullif(
            col(hour_col), last(hour_col, ignorenulls=True).over(earlier_window)
        )

    def next_change_time(hour_col: str) -> Column:
        return F.min(when(isnotnull(hour_col), col("received_at"))).over(later_window)

    arrivals = pack_hours(
        filter_with_plant_and_date(commitments), [*UNIT_KEYS, "received_at"]
    )
    versions = unpack_hours(
        arrivals.withColumns(
            {hour_col: null_if_unchanged(hour_col) for hour_col in HOUR_COLUMNS}
        ),
        earlier_versions=[
            count(hour_col).over(earlier_window) for hour_col in HOUR_COLUMNS
        ],
        valid_to=[next_change_time(hour_col) for hour_col in HOUR_COLUMNS],
    )
    return versions.select(
        *SLOT_KEYS,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "kwh",
        col("received_at").alias("valid_from"),
        "valid_to",
    )


def diff_workbook_revisions(workbooks: Workbooks) -> DataFrame:
    """Return the plant-days that differ between each workbook and its previous readable version.

    ``old_kwh`` is null for added plant-days, and ``new_kwh`` is null for removed ones.
    """
    versions = with_row_numbers(
        workbooks.readable(), ["file_name"], ["received_at", "workbook_id"]
    )
    id_cols = ["workbook_id", "previous_workbook_id"]
    version_pairs = with_shifted_values(
        versions, ["file_name"], -1, previous_workbook_id="workbook_id"
    )
    exploded_pairs = version_pairs.na.drop(subset=id_cols).select(
        *id_cols, explode(array(*id_cols)).alias("side_id")
    )

    daily_totals = (
        filter_with_plant_and_date(workbooks.all_readings())
        .groupBy(col("workbook_id").alias("side_id"), *PLANT_DAY_KEYS)
        .agg(total("kwh").alias("kwh"))
    )
    is_new = col("side_id") == col("workbook_id")
    return (
        daily_totals.join(exploded_pairs, "side_id")
        .groupBy("workbook_id", *PLANT_DAY_KEYS, "previous_workbook_id")
        .agg(
            F.max(when(~is_new, col("kwh"))).alias("old_kwh"),
            F.max(when(is_new, col("kwh"))).alias("new_kwh"),
        )
        .where(differs(col("old_kwh"), col("new_kwh")))
    )
