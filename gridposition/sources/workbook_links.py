"""Download the workbooks that generators share as links."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gridposition.functions.times import time_literal
from gridposition.sources.schemas import CAPACITY_WORKBOOKS
from gridposition.transport import (
    NO_RESPONSE_STATUS,
    http_download,
    attempts_with_backoff,
)


def download_workbooks(
    links: DataFrame,
    connections: int = 8,
    max_attempts: int = 5,
    backoff_seconds: float = 1.0,
    download: Callable[[str], tuple[int, bytes | None]] = http_download,
) -> DataFrame:
    """Download ``links`` into the capacity workbooks schema, with ``received_at`` set to now.

    Executors download the files each time the result is evaluated, so persist it before reuse.
    A link that exhausts its retries fails the job; otherwise its plants would be silently missing
    from the report.

    Args:
        links: Rows of ``file_name`` and ``url``; duplicate rows are downloaded once.
        connections: Maximum number of concurrent downloads across the cluster.
        download: Sends one request. Supply your own to add credentials or a proxy.
    """

    def download_with_retries(file_name: str, url: str) -> bytes | None:
        status = NO_RESPONSE_STATUS
        for _ in attempts_with_backoff(max_attempts, backoff_seconds):
            status, content = download(url)
            if status == 200:
                return content
        # A shared link acts as a credential, so keep the URL out of the error message.
        raise ConnectionError(
            f"cannot download {file_name}: the last status was {status}"
        )

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("url")
            for index, link in enumerate(batch.to_pylist()):
                content = pa.array(
                    [download_with_retries(link["file_name"], link["url"])], pa.binary()
                )
                yield metadata.slice(index, 1).append_column("content", content)

    now = time_literal(datetime.now(UTC).replace(tzinfo=None))
    workbook_id = xxhash64("file_name", "url", now).alias("workbook_id")
    return (
        links.select(workbook_id, "file_name", now.alias("received_at"), "url")
        .distinct()
        .repartition(connections)
        .mapInArrow(download_batches, CAPACITY_WORKBOOKS.ddl)
    )
