"""Streaming monitors for plant overcommitment, plant inactivity and market service failures."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    min_by,
    window,
)

from gridposition.functions.quantities import or_zero, total
from gridposition.functions.times import hours_between, time_literal
from gridposition.market import KWH_TOLERANCE
from gridposition.operators.groups import join_null_safe, with_running_totals
from gridposition.operators.normalize import filter_with_plant_and_date, normalize_feed
from gridposition.operators.position import PLANT_DAY_KEYS, daily_capacity
from gridposition.sources import schemas
from gridposition.sources.replies import has_invalid_body, with_reply_fault
from gridposition.storage.scratch import checkpoint
from gridposition.storage.tables import DailyTable, Table, collect_trade_dates
from gridposition.streaming.job import (
    StreamJob,
    merge_batch_sums_once,
    append_batch_once,
    is_batch_pending,
)


class OutOfOrderError(RuntimeError):
    """Raised when a batch has rows from before the previous batch's end. It is not applied."""


def _advance_event_time(
    table: Table, arrival_bounds_df: DataFrame, may_tie: bool
) -> str | None:
    """Validate batch order and return the new high-water mark, to be committed as ``clock``.

    ``arrival_bounds_df`` is a single row with the batch's minimum and maximum arrival times.
    """
    high_water_mark, (batch_start, batch_end) = (
        table.mark("clock"),
        arrival_bounds_df.first(),
    )
    if batch_start is None:
        return high_water_mark
    previous_end = high_water_mark and datetime.fromisoformat(high_water_mark)
    if previous_end and (
        batch_start < previous_end or (batch_start == previous_end and not may_tie)
    ):
        raise OutOfOrderError(
            f"rows received at {batch_start} landed out of order: {table.path} has reached {previous_end}."
            " Replay the history into a new output folder to take them in."
        )
    return batch_end.isoformat()


class OvercommitAlerts(StreamJob):
    """Emit one alert per plant-day, when its cumulative commitments first exceed its capacity.

    Rows must arrive in ``received_at`` order, with equal timestamps in the same batch, or the
    stream fails. Alerts are never retracted, even if a negative correction follows.
    """

    sources = (schemas.COMMITMENTS,)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        key_ddl = "plant string, trade_date date"
        state_ddl = "earlier_kwh double, earlier_alerts bigint"
        alert_ddl = "alert_at timestamp_ntz, committed_kwh double, capacity_kwh double"
        self.capacity = DailyTable(spark, f"{output}/capacity")
        self.committed = DailyTable(
            spark, f"{output}/committed", f"{key_ddl}, {state_ddl}"
        )
        self.alerts = Table(spark, f"{output}/alerts", f"{key_ddl}, {alert_ddl}")

    def set_capacity(self, capacity: DataFrame) -> None:
        """Overwrite the daily capacity totals that commitments are checked against."""
        self.capacity.replace(daily_capacity(capacity))

    def rows(self, commitments: DataFrame) -> DataFrame:
        return filter_with_plant_and_date(normalize_feed(commitments)).select(
            *PLANT_DAY_KEYS, "received_at", "kwh"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.committed, batch_id):
            return
        arrival_sums_df = checkpoint(
            batch.groupBy(*PLANT_DAY_KEYS, "received_at").agg(total("kwh").alias("kwh"))
        )
        arrival_bounds_df = arrival_sums_df.select(
            F.min("received_at"), F.max("received_at")
        )
        high_water_mark = _advance_event_time(
            self.committed, arrival_bounds_df, may_tie=False
        )
        days = collect_trade_dates(arrival_sums_df)
        # Write alerts first, because they depend on the totals from before this batch.
        alerts_df = checkpoint(self._new_alerts(arrival_sums_df, days))
        append_batch_once(self.alerts, alerts_df, batch_id)
        increments_df = arrival_sums_df.select(
            *PLANT_DAY_KEYS, col("kwh").alias("earlier_kwh")
        ).unionByName(
            alerts_df.select(*PLANT_DAY_KEYS, lit(1).alias("earlier_alerts")),
            allowMissingColumns=True,
        )
        merge_batch_sums_once(
            self.committed, increments_df, days, batch_id, clock=high_water_mark
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _new_alerts(self, arrival_sums_df: DataFrame, days: list[date]) -> DataFrame:
        unalerted_df = (
            self.capacity.read_days(days)
            .join(self.committed.read_days(days), PLANT_DAY_KEYS, "left")
            .where(isnull("earlier_alerts"))
        )
        running_totals_df = with_running_totals(
            arrival_sums_df, PLANT_DAY_KEYS, ["received_at"], kwh=col("kwh")
        )
        committed_kwh = or_zero("earlier_kwh") + col("kwh_through")
        return (
            join_null_safe(running_totals_df, unalerted_df, PLANT_DAY_KEYS)
            .where(committed_kwh - col("capacity_kwh") > KWH_TOLERANCE)
            .groupBy(PLANT_DAY_KEYS)
            .agg(
                F.min("received_at").alias("alert_at"),
                min_by(committed_kwh, "received_at").alias("committed_kwh"),
                F.max("capacity_kwh").alias("capacity_kwh"),
            )
        )


class PlantInactivityAlerts(StreamJob):
    """Detect gaps longer than ``inactivity_threshold`` in which a plant sent no capacity rows.

    The high-water mark is the latest arrival time across all plants. A gap is stored as open once
    the high-water mark is more than the threshold past the plant's last arrival, and is closed
    when the plant resumes. Rows must arrive in ``received_at`` order, or the stream fails.
    """

    sources = (schemas.CAPACITY_READINGS,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        inactivity_threshold: timedelta = timedelta(hours=36),
    ) -> None:
        super().__init__(spark, output)
        self.patience = inactivity_threshold
        gap_schema = "plant string, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_hours double"
        self.closed = Table(spark, f"{output}/closed_silences", gap_schema)
        self.open = Table(spark, f"{output}/open_silences", gap_schema)
        self.last_seen = Table(
            spark, f"{output}/last_seen", "plant string, last_at timestamp_ntz"
        )

    def rows(self, capacity: DataFrame) -> DataFrame:
        return capacity.select("plant", "received_at")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.last_seen, batch_id):
            batch_activity_df = self._spells(batch)
            arrival_bounds_df = batch_activity_df.select(
                F.min("first_at"), F.max("last_at")
            )
            high_water_mark = _advance_event_time(
                self.last_seen, arrival_bounds_df, may_tie=True
            )
            prior_activity_df = self.last_seen.read().withColumn(
                "first_at", col("last_at")
            )
            activity_df = prior_activity_df.unionByName(batch_activity_df)
            next_arrival = lead("first_at").over(
                Window.partitionBy("plant").orderBy("first_at", "last_at")
            )
            gaps_df = activity_df.withColumn("resumed_at", next_arrival)
            append_batch_once(
                self.closed, self._silences(gaps_df, col("resumed_at")), batch_id
            )
            last_seen_df = activity_df.groupBy("plant").agg(
                F.max("last_at").alias("last_at")
            )
            self.last_seen.replace(last_seen_df, batch=batch_id, clock=high_water_mark)

        open_gaps_df = self.last_seen.read().withColumn(
            "resumed_at", lit(None).cast("timestamp_ntz")
        )
        if high_water_mark := self.last_seen.mark("clock"):
            self.open.replace(
                self._silences(open_gaps_df, time_literal(high_water_mark))
            )

    def result(self) -> DataFrame:
        return self.closed.read().unionByName(self.open.read())

    def _spells(self, batch: DataFrame) -> DataFrame:
        """Return each plant's first and last arrival time per time bucket in the batch.

        Buckets are as wide as the inactivity threshold, so no reportable gap fits inside one and
        the intermediate arrivals can be ignored. Rows without a plant code are kept under a null
        plant, because they also advance the high-water mark.
        """
        time_since_epoch = col("received_at") - time_literal("1970-01-01")
        time_bucket = call_function("div", time_since_epoch, lit(self.patience)).alias(
            "stretch"
        )
        activity_df = batch.groupBy("plant", time_bucket).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        return checkpoint(activity_df.drop("stretch"))

    def _silences(self, gaps_df: DataFrame, gap_end: Column) -> DataFrame:
        gap_start = col("last_at")
        return gaps_df.where(
            isnotnull("plant") & (gap_end - gap_start > lit(self.patience))
        ).select(
            "plant",
            gap_start.alias("silent_from"),
            "resumed_at",
            hours_between(gap_start, gap_end).alias("silent_hours"),
        )


class FetchHealthMonitor(StreamJob):
    """Track the market service's failure rate over six-hour windows that slide every hour.

    Spark's state store holds one row per hour regardless of traffic, so the aggregation needs no
    watermark and never drops late responses.
    """

    sources = (schemas.COMMITMENT_RESPONSES,)
    arrival_column = "fetched_at"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "period_start timestamp_ntz, period_end timestamp_ntz, replies bigint, "
            "bad_status bigint, bad_body bigint, failure_rate double"
        )
        self.periods = Table(spark, f"{output}/periods", schema)

    def rows(self, responses: DataFrame) -> DataFrame:
        failure_count = col("bad_status") + col("bad_body")
        return (
            with_reply_fault(responses)
            .groupBy(window("fetched_at", "6 hours", "1 hour"))
            .agg(
                count("*").alias("replies"),
                count_if(col("http_status") != 200).alias("bad_status"),
                count_if(has_invalid_body()).alias("bad_body"),
            )
            .select(
                col("window.start").alias("period_start"),
                col("window.end").alias("period_end"),
                "replies",
                "bad_status",
                "bad_body",
                (failure_count / col("replies")).alias("failure_rate"),
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.periods.upsert(checkpoint(batch), ["period_start"])

    def result(self) -> DataFrame:
        return self.periods.read()
