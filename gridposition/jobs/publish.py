"""Publish the fleet report to each trader, filtered to that trader's plants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit

from gridposition.functions.quantities import or_zero
from gridposition.operators.portfolios import join_traders
from gridposition.sinks.delivery import deliver
from gridposition.sinks.hosts import FileHost
from gridposition.sinks.report_csv import write_partitioned_parts
from gridposition.storage.scratch import checkpoint, new_scratch_path
from gridposition.storage.tables import Table

TRADER_FILE_NAME = "reporte_compra_venta_%d.csv"


def publish_reports(
    report: DataFrame,
    portfolios: DataFrame,
    recipients: DataFrame,
    output: str,
    host: FileHost,
    connections: int | None = None,
) -> DataFrame:
    """Write one CSV per recipient to ``outbox``, upload it, and store and return the ``receipts``.

    A trader with no report rows gets a header-only file. Rerunning with the same output folder
    uploads only the files that were not accepted or have changed.

    Args:
        recipients: One row per ``trader_id``, with any additional columns that ``host`` needs.
        connections: Maximum number of concurrent uploads. Defaults to one per cluster core.
    """
    spark = report.sparkSession
    report = checkpoint(report)
    parts_path = new_scratch_path(spark, "trader-parts")
    write_partitioned_parts(join_traders(report, portfolios), "trader_id", parts_path)

    plant_row_counts = join_traders(report.groupBy("plant").count(), portfolios)
    trader_row_counts = plant_row_counts.groupBy("trader_id").agg(
        F.sum("count").alias("report_rows")
    )
    files = recipients.join(trader_row_counts, "trader_id", "left").withColumns(
        {
            "report_rows": or_zero("report_rows"),
            "file_name": format_string(TRADER_FILE_NAME, "trader_id"),
            "parts": concat(
                lit(f"{parts_path}/trader_id="), col("trader_id").cast("string")
            ),
        }
    )
    receipt_columns = ["trader_id", "file_name", "report_rows"]
    receipts = deliver(
        files, receipt_columns, f"{output}/outbox", host, connections=connections
    )
    return Table(spark, f"{output}/receipts").replace(receipts)
