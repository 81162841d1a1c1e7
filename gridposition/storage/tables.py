"""Parquet tables with atomic commits.

Spark's overwrite modes delete before they write, partition by partition, so an interrupted job
can lose data. Here each change is an ordinary Parquet write to a new directory, followed by a
small commit file that lists the active directories::

    report/data/write=w3f2a.../trade_date=2024-07-08/part-....parquet
    report/commits/00000002.json

This also lets a job read a table while overwriting parts of it. Files are never deleted:
``Table.superseded`` lists the directories that a retention job may remove. Concurrent writers
are not supported.
"""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gridposition.storage.folders import Folder

logger = logging.getLogger(__name__)

_PARTITION_COLUMN = "trade_date"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_trade_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted, distinct non-null trade dates. One row per day fits on the driver."""
    days = rows.select(_PARTITION_COLUMN).distinct().collect()
    return sorted(day for (day,) in days if day is not None)


def _parse_partition_date(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _new_write_dir_name() -> str:
    """Return a unique partition-style directory name whose value is never inferred as numeric."""
    return f"write=w{uuid4().hex}"


def _commit_path(version: int) -> str:
    return f"commits/{version:08}.json"


@dataclass(frozen=True)
class _Commit:
    """A snapshot of a table's schema, active directories and metadata at one version."""

    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """An unpartitioned table that supports atomic overwrite, append and upsert.

    Every write accepts ``metadata`` keyword arguments, which are committed atomically with the
    data. After a restart, a job can look them up with ``mark`` to skip completed steps.

    Args:
        schema: DDL schema, required only to read the table before its first commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._initial_schema = schema
        self._version = 0
        self._head = _Commit()
        commits = [
            name for name in self._folder.names("commits") if name.endswith(".json")
        ]
        if commits:
            self._load(int(commits[-1].removesuffix(".json")))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest().schema is not None

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest committed metadata value for ``name``, or ``default`` if unset."""
        return self._latest().marks.get(name, default)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self._latest().folders)

    def replace(self, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._catch_up()
        self._commit(rows.schema, self._write(rows), metadata)
        return self.read()

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append ``rows`` to the table."""
        existing_dirs = self._latest().folders
        self._commit(rows.schema, existing_dirs + self._write(rows), metadata)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **metadata: Any) -> None:
        """Insert ``rows``, replacing existing rows that match on ``keys``. Nulls never match."""
        self.replace(
            self.read().join(rows, list(keys), "anti").unionByName(rows), **metadata
        )

    def superseded(self) -> list[str]:
        """List the data directories that are superseded or were orphaned by an interrupted job."""
        write_dirs = self._folder.names("data")
        all_dirs = {
            name
            for write_dir in write_dirs
            for name in self._day_folders(write_dir) or [write_dir]
        }
        active_dirs = set(self._latest().folders)
        return [f"{self.path}/data/{name}" for name in sorted(all_dirs - active_dirs)]

    def _write(self, rows: DataFrame) -> list[str]:
        """Stage ``rows`` without committing them, and return the directories written."""
        write_dir = _new_write_dir_name()
        rows.write.parquet(f"{self.path}/data/{write_dir}")
        return [write_dir]

    def _day_folders(self, write_dir: str) -> list[str]:
        names = self._folder.names(f"data/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _load(self, version: int) -> None:
        self._head = _Commit(
            **json.loads(self._folder.read_text(_commit_path(version)))
        )
        self._version = version

    def _catch_up(self) -> None:
        while self._folder.has(_commit_path(self._version + 1)):
            self._load(self._version + 1)

    def _latest(self) -> _Commit:
        self._catch_up()
        return self._head

    def _scan(self, folders: list[str]) -> DataFrame:
        schema_json = self._head.schema
        schema = (
            StructType.fromJson(schema_json) if schema_json else self._initial_schema
        )
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not folders:
            # limit(0) marks the relation as empty, so the optimizer can prune joins and unions.
            return self.spark.createDataFrame([], schema).limit(0)
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_path)
        return reader.parquet(*(f"{data_path}/{name}" for name in folders)).select(
            schema.names
        )

    def _commit(
        self, schema: StructType, folders: list[str], metadata: dict[str, Any]
    ) -> None:
        """Commit ``folders`` as the next version. Fails if another writer has committed first."""
        version = self._version + 1
        commit = _Commit(schema.jsonValue(), folders, {**self._head.marks, **metadata})
        self._folder.create_text(_commit_path(version), json.dumps(asdict(commit)))
        self._head, self._version = commit, version
        logger.info("committed version %d of %s", version, self.path)


class DailyTable(Table):
    """A table partitioned by ``trade_date``, with partition-level reads and overwrites.

    Args:
        clustered_by: Columns to sort each file by, to enable data skipping on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        clustered_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._clustered_by = clustered_by

    def days(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        return sorted(
            {_parse_partition_date(folder) for folder in self._latest().folders}
            - {None}
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing files in any other partition."""
        requested_days = set(days)
        return self._scan(
            [
                name
                for name in self._latest().folders
                if _parse_partition_date(name) in requested_days
            ]
        )

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read the partitions from ``start`` to ``end``, inclusive."""
        return self.read_days(day for day in self.days() if start <= day <= end)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], **metadata: Any
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``.

        A listed partition with no new rows becomes empty. Other partitions are not modified.

        Raises:
            ValueError: If any row falls outside ``days``. The table is left unchanged.
        """
        target_days = set(days)
        retained_dirs = [
            name
            for name in self._latest().folders
            if _parse_partition_date(name) not in target_days
        ]
        new_dirs = self._write(rows)
        if unexpected_days := sorted(
            str(day)
            for day in map(_parse_partition_date, new_dirs)
            if day not in target_days
        ):
            raise ValueError(
                f"rows for days that are not being replaced: {', '.join(unexpected_days)}"
            )
        self._commit(rows.schema, retained_dirs + new_dirs, metadata)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **metadata: Any) -> None:
        days = collect_trade_dates(rows)
        merged_df = (
            self.read_days(days).join(rows, list(keys), "anti").unionByName(rows)
        )
        self.replace_days(merged_df, days, **metadata)

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = _new_write_dir_name()
        # Rebalancing splits skewed date partitions across tasks and coalesces small ones.
        rebalanced_df = rows.hint(
            "rebalance", col(_PARTITION_COLUMN)
        ).sortWithinPartitions(_PARTITION_COLUMN, *self._clustered_by)
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.path}/data/{write_dir}"
        )
        return self._day_folders(write_dir)
