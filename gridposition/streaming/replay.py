"""Backfill a new streaming job's state by replaying historical data from the landing zone."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from gridposition.functions.times import time_literal
from gridposition.operators.groups import ensure_parallelism
from gridposition.sources.landing import LandingZone
from gridposition.storage.folders import Folder
from gridposition.streaming.job import StreamJob


def replay(job: StreamJob, landing: LandingZone, batches: int = 3) -> DataFrame:
    """Replay the job's source tables in arrival order and return its result.

    The history is copied once and split into ``batches`` periods. Each period is moved into
    ``<output>/inbox`` in turn, and the job resumes from its checkpoint to process it. Afterwards
    the job can be started on the same inbox to ingest live files.
    """
    source_dfs = {
        table.name: landing.raw(table).select(*table.columns) for table in job.sources
    }
    period = _assign_arrival_period(source_dfs.values(), job.arrival_column, batches)
    output_dir = Folder(job.spark, job.output)
    for name, df in source_dfs.items():
        # Write periods separately: one partitioned write would make every task sort all its rows.
        for period_index in range(batches):
            period_df = df.where(period == period_index)
            if not period_df.isEmpty():
                path = f"{job.output}/history/{name}/period={period_index}"
                ensure_parallelism(period_df, job.arrival_column).write.parquet(path)
        output_dir.make(f"inbox/{name}")

    for period_index in range(batches):
        for name in source_dfs:
            staged_path = f"history/{name}/period={period_index}"
            if output_dir.has(staged_path):
                output_dir.move(staged_path, f"inbox/{name}/history-{period_index}")
        job.start(f"{job.output}/inbox").awaitTermination()
    return job.result()


def _assign_arrival_period(
    dfs: Iterable[DataFrame], arrival_column: str, num_periods: int
) -> Column:
    """Return a column that buckets rows into 0-based periods by arrival time.

    Periods have roughly equal numbers of distinct timestamps. Equal timestamps share a period.
    """
    timestamps_df = reduce(
        DataFrame.union, (df.select(arrival_column).distinct() for df in dfs)
    )
    quantiles = [
        percentile_approx(arrival_column, i / num_periods)
        for i in range(1, num_periods)
    ]
    period_ends = timestamps_df.select(quantiles).first() if quantiles else []
    after_end_flags = [
        (col(arrival_column) > time_literal(end)).cast("int")
        for end in period_ends
        if end is not None
    ]
    return sum(after_end_flags, lit(0))
