"""Land workbooks from a file store incrementally, so each is copied and decoded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from gridposition.operators.groups import (
    with_row_numbers,
    ensure_parallelism,
    with_shifted_values,
)
from gridposition.sources.schemas import CAPACITY_WORKBOOKS
from gridposition.sources.workbooks import parse_workbooks
from gridposition.storage.scratch import checkpoint_to_parquet
from gridposition.storage.tables import Table

_VERSION_KEY = ["workbook_id", "file_name", "received_at", "sha256"]


class WorkbookStore:
    """Manages the append-only ``raw_workbooks`` and ``decoded_workbooks`` tables under a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.raw = Table(spark, f"{folder}/raw_workbooks", CAPACITY_WORKBOOKS.ddl)
        schema = parse_workbooks(_with_checksum(self.raw.read())).schema.toDDL()
        self.decoded = Table(spark, f"{folder}/decoded_workbooks", schema)

    def land(self, incoming: DataFrame) -> DataFrame:
        """Append files whose checksum differs from their previous version; return all decoded ones.

        Linked files are downloaded on every run and get a new ID even if their content is unchanged.
        """
        existing = self.decoded.read().select(_VERSION_KEY)
        incoming = CAPACITY_WORKBOOKS.check(incoming).select(
            *CAPACITY_WORKBOOKS.columns
        )
        unseen = checkpoint_to_parquet(
            _with_checksum(incoming.join(existing, "workbook_id", "anti")), "offered"
        )

        versions = existing.union(unseen.select(_VERSION_KEY))
        numbered = with_row_numbers(
            versions, ["file_name"], ["received_at", "workbook_id"]
        )
        changes = with_shifted_values(
            numbered, ["file_name"], -1, before="sha256"
        ).where(~col("sha256").eqNullSafe(col("before")))
        new_ids = checkpoint_to_parquet(
            changes.select("workbook_id").join(existing, "workbook_id", "anti"),
            "new-ids",
        )
        if not new_ids.isEmpty():
            new_workbooks = unseen.join(new_ids, "workbook_id", "semi")
            self.raw.append(
                new_workbooks.drop("sha256").join(
                    self.raw.read(), "workbook_id", "anti"
                )
            )
            repartitioned = ensure_parallelism(unseen, "workbook_id").join(
                new_ids, "workbook_id", "semi"
            )
            self.decoded.append(parse_workbooks(repartitioned))
        return self.decoded.read()


def _with_checksum(workbooks: DataFrame) -> DataFrame:
    return workbooks.withColumn("sha256", sha2(coalesce("content", lit(b"")), 256))
