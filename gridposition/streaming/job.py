"""Base class and helpers for streaming jobs: sources, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridposition.operators.normalize import harmonize_columns
from gridposition.operators.position import PLANT_DAY_KEYS
from gridposition.sources.schemas import LandedTableSchema
from gridposition.storage.folders import Folder
from gridposition.storage.tables import DailyTable, Table


class StreamJob(ABC):
    """Base job that streams Parquet files from ``<inbox>/<table>/`` into tables in ``output``.

    After a restart, Spark passes the unfinished micro-batch to ``update`` again. Each table is
    committed with its last batch ID, so tables that already contain the batch are skipped.
    """

    sources: ClassVar[Sequence[LandedTableSchema]]
    arrival_column: ClassVar[str] = "received_at"
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Build the DataFrame to process from one stream per source, with harmonized columns."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(
        self, inbox: str, max_batch_bytes: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query. By default, process all available data and then stop."""
        streams = [self._read(inbox, table, max_batch_bytes) for table in self.sources]
        return (
            self.rows(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _read(
        self, inbox: str, table: LandedTableSchema, max_batch_bytes: int | None
    ) -> DataFrame:
        Folder(self.spark, inbox).make(table.name)
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return harmonize_columns(
            reader.parquet(f"{inbox}/{table.name}"), table.common_names
        )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return True if the batch has not yet been applied to ``table``."""
    last_batch_id = table.mark("batch", -1)
    if last_batch_id > batch_id:
        # Spark only retries its latest batch. Continuing would skip new rows as already applied.
        raise RuntimeError(
            f"{table.path} is ahead of the stream; its checkpoint has been lost"
        )
    return last_batch_id < batch_id


def append_batch_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append ``df`` idempotently, skipping the write if the batch is already committed."""
    if is_batch_pending(table, batch_id):
        table.append(df, batch=batch_id)


def merge_batch_sums_once(
    table: DailyTable,
    sums_df: DataFrame,
    days: Sequence[date],
    batch_id: int,
    **metadata: Any,
) -> None:
    """Idempotently add ``sums_df`` to the stored plant-day totals, overwriting only ``days``."""
    if is_batch_pending(table, batch_id):
        measures = [
            F.sum(name).alias(name)
            for name in sums_df.columns
            if name not in PLANT_DAY_KEYS
        ]
        merged_df = (
            table.read_days(days)
            .unionByName(sums_df)
            .groupBy(PLANT_DAY_KEYS)
            .agg(*measures)
        )
        table.replace_days(merged_df, days, batch=batch_id, **metadata)
