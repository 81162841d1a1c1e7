"""Streaming jobs that incrementally update daily totals and the fleet report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)

from gridposition.functions.quantities import total
from gridposition.functions.times import start_of_day
from gridposition.jobs.fleet_report import FleetReport
from gridposition.market import CAPACITY, COMMITMENTS, PRICES, SPOT_PRICE, PriceSeries
from gridposition.operators.groups import deal, join_null_safe
from gridposition.operators.normalize import filter_with_plant_and_date, normalize_feed
from gridposition.operators.position import (
    PLANT_DAY_KEYS,
    union_energy_feeds,
    sum_feed_kwh,
)
from gridposition.operators.revisions import SLOT_KEYS, UNIT_KEYS, latest_values
from gridposition.sources import schemas
from gridposition.sources.workbooks import Workbooks, current_versions
from gridposition.storage.scratch import checkpoint, checkpoint_to_parquet
from gridposition.storage.tables import DailyTable, Table, collect_trade_dates
from gridposition.streaming.job import (
    StreamJob,
    merge_batch_sums_once,
    append_batch_once,
)

_PLANT_DAY_SCHEMA = "plant string, trade_date date"


class FleetReportStream(StreamJob):
    """Maintain the fleet's buy/sell report.

    Late rows are never dropped, and a late price triggers revaluation of its trade date.
    """

    sources = (schemas.CAPACITY_READINGS, schemas.COMMITMENTS, schemas.SPOT_PRICES)

    def __init__(
        self, spark: SparkSession, output: str, series: PriceSeries = SPOT_PRICE
    ) -> None:
        super().__init__(spark, output)
        self.fleet = FleetReport(spark, output, series)

    def rows(
        self, capacity: DataFrame, commitments: DataFrame, prices: DataFrame
    ) -> DataFrame:
        readings_df = union_energy_feeds(
            normalize_feed(capacity), normalize_feed(commitments)
        ).select("feed", *PLANT_DAY_KEYS, "kwh")
        prices_df = self.fleet.relevant(normalize_feed(prices)).select(
            lit(PRICES).alias("feed"), "trade_date", "price"
        )
        return readings_df.unionByName(prices_df, allowMissingColumns=True)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Readings have a null price and prices a null plant, so one groupBy covers all three feeds.
        sums_df = checkpoint(
            batch.groupBy(*PLANT_DAY_KEYS, "price").agg(
                sum_feed_kwh(CAPACITY).alias("capacity_kwh"),
                sum_feed_kwh(COMMITMENTS).alias("commitment_kwh"),
                count("*").cast("int").alias("copies"),
            )
        )
        balances_df = sums_df.where(isnotnull("plant")).drop("price", "copies")
        prices_df = sums_df.where(isnull("plant")).select(
            "trade_date", explode(array_repeat("price", "copies")).alias("price")
        )
        days = collect_trade_dates(sums_df)
        merge_batch_sums_once(self.fleet.balances, balances_df, days, batch_id)
        append_batch_once(self.fleet.prices, prices_df, batch_id)
        self.fleet.restate(days)

    def result(self) -> DataFrame:
        return self.fleet.report.read()


class DailyCommitmentsStream(StreamJob):
    """Aggregate commitments per plant and day into on-time and late totals.

    A day's cutoff is ``open_for`` after the start of that day. Unlike a watermark, the cutoff is
    independent of batch boundaries, and one row with a mistyped year cannot make other rows late.
    """

    sources = (schemas.COMMITMENTS,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        open_for: timedelta = timedelta(hours=48),
    ) -> None:
        super().__init__(spark, output)
        self.open_for = open_for
        measures_ddl = (
            "commitment_kwh double, row_count bigint, late_kwh double, late_rows bigint"
        )
        self.totals = DailyTable(
            spark, f"{output}/totals", f"{_PLANT_DAY_SCHEMA}, {measures_ddl}"
        )
        self.late_rows = Table(spark, f"{output}/late_rows")

    def rows(self, commitments: DataFrame) -> DataFrame:
        cutoff = start_of_day(col("trade_date")) + lit(self.open_for)
        return filter_with_plant_and_date(normalize_feed(commitments)).withColumn(
            "is_late", col("received_at") >= cutoff
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("is_late")
        sums_df = checkpoint(
            batch.groupBy(PLANT_DAY_KEYS).agg(
                total("kwh", where=~is_late).alias("commitment_kwh"),
                count_if(~is_late).alias("row_count"),
                total("kwh", where=is_late).alias("late_kwh"),
                count_if(is_late).alias("late_rows"),
            )
        )
        late_df = batch.where(is_late).select(*SLOT_KEYS, "kwh", "received_at")
        append_batch_once(self.late_rows, late_df, batch_id)
        merge_batch_sums_once(
            self.totals, sums_df, collect_trade_dates(sums_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class CurrentCapacityStream(StreamJob):
    """Compute daily capacity from the latest revision of each reading.

    Readings are stored in an append-only log, partitioned by date and clustered by plant. The
    plant-days affected by a batch are recomputed from it, so late revisions rewrite no readings.
    """

    sources = (schemas.CAPACITY_READINGS,)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        measures_ddl = (
            "capacity_kwh double, readings bigint, replaced_rows bigint, "
            "last_received_at timestamp_ntz"
        )
        self.readings = DailyTable(spark, f"{output}/readings", clustered_by=["plant"])
        self.totals = DailyTable(
            spark, f"{output}/totals", f"{_PLANT_DAY_SCHEMA}, {measures_ddl}"
        )

    def rows(self, capacity: DataFrame) -> DataFrame:
        return filter_with_plant_and_date(normalize_feed(capacity)).select(
            *SLOT_KEYS, "trade_date", "kwh", "received_at"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        append_batch_once(self.readings, batch, batch_id)
        affected_keys_df = checkpoint_to_parquet(
            batch.select(PLANT_DAY_KEYS).distinct(), "touched"
        )
        days = collect_trade_dates(affected_keys_df)
        readings_df = self.readings.read_days(days)
        affected_df = readings_df.join(affected_keys_df, PLANT_DAY_KEYS, "semi")
        recomputed_df = self._totals_of(
            deal(affected_df, [*UNIT_KEYS, "trade_date"], readings_df.count())
        )
        unchanged_df = self.totals.read_days(days).join(
            affected_keys_df, PLANT_DAY_KEYS, "anti"
        )
        self.totals.replace_days(unchanged_df.unionByName(recomputed_df), days)

    def result(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _totals_of(readings_df: DataFrame) -> DataFrame:
        latest_df = latest_values(
            readings_df, [*SLOT_KEYS, "trade_date"], "kwh", count("*").alias("rows")
        )
        return latest_df.groupBy(PLANT_DAY_KEYS).agg(
            total("kwh").alias("capacity_kwh"),
            count("*").alias("readings"),
            F.sum(col("rows") - 1).alias("replaced_rows"),
            F.max("received_at").alias("last_received_at"),
        )


class WorkbookCapacityStream(StreamJob):
    """Compute daily capacity from workbooks. A resent file fully supersedes its earlier versions.

    Each workbook is parsed once, on arrival, and stored as totals per plant and day.
    """

    sources = (schemas.CAPACITY_WORKBOOKS,)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        measures_ddl = "capacity_kwh double, row_count bigint, file_count bigint"
        self.versions = Table(spark, f"{output}/versions")
        self.unreadable = Table(spark, f"{output}/unreadable_workbooks")
        self.sums = DailyTable(spark, f"{output}/workbook_sums")
        self.totals = DailyTable(
            spark, f"{output}/totals", f"{_PLANT_DAY_SCHEMA}, {measures_ddl}"
        )

    def rows(self, workbooks: DataFrame) -> DataFrame:
        return workbooks

    def update(self, batch: DataFrame, batch_id: int) -> None:
        workbooks = Workbooks(batch)
        self._record(workbooks, batch_id)
        self._restate(workbooks.readable().select("file_name").distinct())

    def result(self) -> DataFrame:
        return self.totals.read()

    def _record(self, workbooks: Workbooks, batch_id: int) -> None:
        """Store each new version's totals and trade dates, or the reason it is unreadable."""
        sums_df = checkpoint(
            filter_with_plant_and_date(workbooks.all_readings())
            .groupBy("workbook_id", *PLANT_DAY_KEYS)
            .agg(total("kwh").alias("kwh"), count("*").alias("rows"))
        )
        workbook_days_df = sums_df.groupBy("workbook_id").agg(
            collect_set("trade_date").alias("days")
        )
        versions_df = workbooks.readable().join(workbook_days_df, "workbook_id", "left")
        append_batch_once(self.unreadable, workbooks.unreadable(), batch_id)
        append_batch_once(self.sums, sums_df, batch_id)
        append_batch_once(self.versions, versions_df, batch_id)

    def _restate(self, file_names_df: DataFrame) -> None:
        """Recompute the totals for every date covered by any version of the given files."""
        versions_df = self.versions.read()
        affected_versions_df = join_null_safe(
            versions_df, file_names_df, ["file_name"], "semi"
        )
        days = collect_trade_dates(
            affected_versions_df.select(explode("days").alias("trade_date"))
        )
        recomputed_df = (
            self.sums.read_days(days)
            .join(current_versions(versions_df), "workbook_id", "semi")
            .groupBy(PLANT_DAY_KEYS)
            .agg(
                F.sum("kwh").alias("capacity_kwh"),
                F.sum("rows").alias("row_count"),
                count("*").alias("file_count"),
            )
        )
        self.totals.replace_days(recomputed_df, days)
