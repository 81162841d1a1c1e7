"""Read and archive workbook files in a shared folder."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    nullif,
    sha2,
    substr,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridposition.functions.quantities import or_zero
from gridposition.functions.times import time_literal
from gridposition.operators.groups import join_null_safe, ensure_parallelism
from gridposition.sources.workbooks import (
    HIDDEN_PATH_PATTERN,
    arrival_sort_key,
    current_versions,
    parse_workbooks,
)
from gridposition.storage.folders import Folder
from gridposition.storage.scratch import checkpoint
from gridposition.storage.tables import Table
from gridposition.storage.task_files import list_files_recursive, write_blocks


def scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files under ``folder`` into the capacity workbooks schema.

    ``file_name`` is the relative path. ``received_at`` is the modification time in UTC, so saving
    a file again creates a new version with a new ID. Empty and hidden files have null content, so
    that jobs report them as unreadable.
    """
    return _read_files(spark, folder).union(_list_skipped_files(spark, folder))


def _list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty and hidden files that Spark's file scan skips."""
    root = Folder(spark, folder).qualified()
    schema = pa.schema({"file_name": pa.string(), "received_at": pa.timestamp("us")})

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [
            {"file_name": name, "received_at": entry.mtime.replace(tzinfo=None)}
            for name, entry in list_files_recursive(root)
            if name.endswith(".xlsx")
            and (entry.size == 0 or re.search(HIDDEN_PATH_PATTERN, name))
        ]
        yield pa.RecordBatch.from_pylist(files, schema)

    skipped = spark.range(1, numPartitions=1).mapInArrow(
        list_files, from_arrow_schema(schema, True)
    )
    workbook_id = xxhash64(lit(root), *skipped.columns)
    return skipped.select(workbook_id, "*", lit(None).cast("binary"))


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    prefix = Folder(spark, folder).qualified().rstrip("/") + "/"
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    since_epoch = unix_micros("modificationTime") * expr("INTERVAL 1 MICROSECOND")
    return files.select(
        xxhash64("path", "modificationTime").alias("workbook_id"),
        substr("path", lit(len(prefix) + 1)).alias("file_name"),
        (time_literal("1970-01-01") + since_epoch).alias("received_at"),
        "content",
    )


class WorkbookArchive:
    """Stores each workbook version as ``<workbook_id>.xlsx``, with a manifest of received files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder).qualified()
        self._register = Table(spark, f"{folder}/register")

    def add(self, workbooks: DataFrame) -> None:
        """Write the workbooks not yet in the archive; null content becomes an empty file."""
        folder = self.folder

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for workbook_id, content in zip(batch["workbook_id"], batch["content"]):
                    write_blocks(
                        f"{folder}/{workbook_id}.xlsx", [content.as_py() or b""]
                    )
                yield batch.drop_columns("content")

        workbooks = ensure_parallelism(workbooks, "workbook_id")
        if self._register.exists():
            workbooks = workbooks.join(self._register.read(), "workbook_id", "anti")
        self._register.append(
            workbooks.mapInArrow(write_files, workbooks.drop("content").schema)
        )

    def inventory(self) -> DataFrame:
        """Return each workbook's size, checksum, readability, and duplicate and version status."""
        files = checkpoint(self._measured())
        originals = files.groupBy("sha256").agg(
            F.min(arrival_sort_key())["workbook_id"].alias("original")
        )
        current = current_versions(files).withColumn("is_current", lit(True))
        return (
            join_null_safe(files, originals, ["sha256"])
            .join(current, "workbook_id", "left")
            .select(
                "workbook_id",
                "file_name",
                "size_bytes",
                "sha256",
                nullif("original", "workbook_id").alias("copy_of"),
                col("fault").isNull().alias("readable"),
                col("is_current").isNotNull().alias("is_current"),
            )
        )

    def _measured(self) -> DataFrame:
        """Add size, checksum and fault to the manifest; files the scan skips count as empty."""
        scanned = _read_files(self.spark, self.folder).select(
            substring_index("file_name", ".", 1)
            .try_cast("bigint")
            .alias("workbook_id"),
            length("content").cast("bigint").alias("size_bytes"),
            sha2("content", 256).alias("sha256"),
            "content",
        )
        # Rebalance to avoid skew: the scan packs the largest files into its first partition.
        parsed = parse_workbooks(scanned.hint("rebalance")).drop("uses_1904", "rows")
        is_empty = col("size_bytes").isNull()
        return (
            self._register.read()
            .join(parsed, "workbook_id", "left")
            .withColumns(
                {
                    "size_bytes": or_zero("size_bytes"),
                    "sha256": coalesce("sha256", sha2(lit(""), 256)),
                    "fault": when(is_empty, "empty_file").otherwise(col("fault")),
                }
            )
        )
