"""Write the report in the CSV format its recipients expect.

Rows are sorted and written in parallel as headerless part files. Concatenating the header and the
parts in name order gives the complete file: UTF-8, no byte order mark, LF line endings.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
)

from gridposition.functions.quantities import nan_to_null
from gridposition.operators.report import REPORT_COLUMNS, REPORT_ORDER, order_report
from gridposition.storage.folders import Folder
from gridposition.storage.scratch import checkpoint
from gridposition.storage.task_files import list_directory, read_blocks

# Column headers, in the order of REPORT_COLUMNS.
HEADER = (
    "CodigoPlanta,Fecha,Capacidad (Kwh),Compromiso (Kwh),Consolidado (Kwh),"
    "Valor,Compromisos_MMCOP,Operación"
)

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Spark quotes a leading comment character, so use one that requires quoting anyway.
    "comment": "\n",
    "maxRecordsPerFile": 500_000,
}

# Spark's part file names contain the task number and a per-task file counter.
_PART_NAME_PATTERN = r"part-(\d+)-.*c(\d+)\.csv$"
# Matches one record: everything up to the next unquoted line feed.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def format_decimal(column_name: str) -> Column:
    """Format a double with 1 to 11 decimal places, without an exponent or negative zero."""

    def format_number(number: Column) -> Column:
        return call_function("format_number", number, lit("0.0##########"))

    value = nan_to_null(col(column_name))
    # The cast rounds the shortest decimal representation; values that overflow have no fraction.
    text = coalesce(
        format_number(value.try_cast("decimal(38, 11)")), format_number(value)
    )
    return (
        when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .otherwise(text)
    )


def write_parts(report: DataFrame, folder: str) -> None:
    """Write the sorted report to a new folder as headerless part files."""
    _format_csv_columns(order_report(report)).write.options(**_CSV_OPTIONS).csv(folder)


def write_partitioned_parts(report: DataFrame, partition_col: str, folder: str) -> None:
    """Write the sorted report to a new folder, partitioned by ``partition_col``.

    Range partitioning also uses the sort columns, so a large recipient is split across many tasks.
    """
    # Most of the cost is per output folder, so fix the count to stop AQE coalescing partitions.
    num_partitions = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [partition_col, *REPORT_ORDER]
    sorted_df = report.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(sort_cols)
    writer = (
        _format_csv_columns(sorted_df, partition_col)
        .write.options(**_CSV_OPTIONS)
        .partitionBy(partition_col)
    )
    # Committer v2 moves files at task commit, instead of sequentially at job commit.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).csv(folder)


def _format_csv_columns(report: DataFrame, *partition_cols: str) -> DataFrame:
    dtypes = dict(report.dtypes)
    formatted_cols = [
        format_decimal(name).alias(name) if dtypes[name] == "double" else col(name)
        for name in REPORT_COLUMNS
    ]
    return report.select(*partition_cols, *formatted_cols)


def write_report_csv(report: DataFrame, folder: str) -> None:
    """Write the report to a new folder as ``header.csv`` plus ``part-*.csv`` files."""
    write_parts(report, folder)
    Folder(report.sparkSession, folder).create_text("header.csv", HEADER + "\n")


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_report_csv`` output as a zero-based ``line_no`` and raw ``csv_line`` per record.

    A quoted field may span lines, so each part file is read whole; the writer limits their size.
    """
    file_name = col("_metadata.file_name")
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv").select(
        regexp_extract("_metadata.file_path", "(.*)/", 1).alias("export"),
        struct(
            regexp_extract(file_name, _PART_NAME_PATTERN, 1)
            .try_cast("int")
            .alias("task"),
            regexp_extract(file_name, _PART_NAME_PATTERN, 2)
            .try_cast("int")
            .alias("file"),
        ).alias("part"),
        regexp_extract_all("value", lit(_CSV_RECORD_PATTERN)).alias("records"),
    )
    files = checkpoint(files)
    # The window holds only one record count per file, so it is smaller than the folder listing.
    part_window = Window.partitionBy("export").orderBy("part")
    offsets = files.select("export", "part", size("records").alias("size")).select(
        "part", (F.sum("size").over(part_window) - col("size")).alias("first_line")
    )
    return (
        files.join(offsets, "part", "left")
        .select("first_line", posexplode_outer("records").alias("index", "csv_line"))
        .where(col("index").isNotNull())
        .select((col("first_line") + col("index")).alias("line_no"), "csv_line")
    )


def stream_concatenated_parts(folder: str) -> Iterator[bytes]:
    """Yield the header, then the folder's part files in order, in blocks. Runs on executors."""
    yield f"{HEADER}\n".encode()
    parts = filter(
        None, (re.match(_PART_NAME_PATTERN, name) for name in list_directory(folder))
    )
    for part in sorted(parts, key=lambda match: (int(match[1]), int(match[2]))):
        yield from read_blocks(f"{folder}/{part.string}")
