"""Upload report files from the executors.

Each file is assembled on shared storage before upload. As soon as a host accepts it, a marker file
with its checksum is written next to it, so task retries and job restarts do not send that host the
same content again. A duplicate upload is only possible if the response is lost or a crash occurs
just before the marker is written.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_type

from gridposition.sinks.hosts import (
    SUCCESS,
    FileHost,
    FolderHost,
    Credentials,
    Recipient,
)
from gridposition.sinks.receipts import with_receipt
from gridposition.sinks.report_csv import stream_concatenated_parts
from gridposition.storage.folders import Folder
from gridposition.storage.task_files import read_blocks, get_file_size, write_blocks
from gridposition.transport import parse_json_object

_ATTEMPT_TYPE = pa.struct(
    [("logged_in", pa.bool_()), ("upload_body", pa.string()), ("error", pa.string())]
)


def _parse_json_body(body: str | bytes | None) -> dict:
    return parse_json_object(body) or {}


def _parse_login(auth_body: str | None) -> Credentials | None:
    data = _parse_json_body(auth_body).get("data")
    if not isinstance(data, dict) or None in (
        data.get("access_token"),
        data.get("account_id"),
    ):
        return None
    return Credentials(data["access_token"], data["account_id"])


def _concatenate_parts(parts_dir: str, path: str, destination: str) -> str:
    """Concatenate part files into ``path`` and return a checksum of the destination and content."""
    digest = hashlib.sha256(f"{destination}\n".encode())

    def stream_and_hash_blocks() -> Iterator[bytes]:
        for block in stream_concatenated_parts(parts_dir):
            digest.update(block)
            yield block

    write_blocks(path, stream_and_hash_blocks())
    return digest.hexdigest()


def _deliver_file(
    recipient: Recipient, staging_dir: str, host: FileHost, resend: bool
) -> dict:
    """Assemble and upload one recipient's file, skipping already accepted content unless ``resend``."""
    file_name = recipient["file_name"]
    path = f"{staging_dir}/{file_name}"
    marker_path = f"{staging_dir}/{file_name}.accepted"
    checksum = _concatenate_parts(recipient["parts"], path, host.destination)
    marker = (
        _parse_json_body(b"".join(read_blocks(marker_path)))
        if get_file_size(marker_path)
        else {}
    )
    if marker.get("checksum") == checksum and not resend:
        return {"logged_in": True, "upload_body": json.dumps(marker)}

    credentials = None
    try:
        credentials = _parse_login(host.log_in(recipient))
        response = (
            _parse_json_body(host.upload(recipient, credentials, file_name, path))
            if credentials
            else {}
        )
    except Exception as error:
        # One failure must not block other recipients. Omit the message, which may contain a token.
        return {"logged_in": credentials is not None, "error": type(error).__name__}

    marker = {
        "checksum": checksum,
        **{key: response.get(key) for key in ("_status", "_datetime")},
    }
    if marker["_status"] == SUCCESS:
        write_blocks(marker_path, [json.dumps(marker).encode()])
    return {"logged_in": credentials is not None, "upload_body": json.dumps(marker)}


def deliver(
    recipients_df: DataFrame,
    passthrough_cols: list[str],
    staging_dir: str,
    host: FileHost,
    resend: bool = False,
    connections: int | None = None,
) -> DataFrame:
    """Lazily assemble and upload one file per row, each time the returned DataFrame is evaluated.

    Args:
        recipients_df: Rows with ``file_name``, the CSV ``parts`` directory and any columns the
            host needs.
        passthrough_cols: Recipient columns to include in the receipts; all others are dropped.
        staging_dir: Shared directory for the assembled files.
        resend: Also upload files that were already accepted with the same content.
        connections: Maximum number of concurrent uploads. Defaults to one per cluster core.

    Returns:
        ``passthrough_cols``, the receipt columns, and an ``error`` column with the type of any
        exception the host raised.
    """
    spark = recipients_df.sparkSession
    staging_dir = Folder(spark, staging_dir).qualified()
    if isinstance(host, FolderHost):
        # Executors would resolve a path without a scheme against their local file system.
        host = replace(host, folder=Folder(spark, host.folder).qualified())

    def deliver_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = [
                _deliver_file(row, staging_dir, host, resend)
                for row in batch.to_pylist()
            ]
            yield batch.select(passthrough_cols).append_column(
                "attempt", pa.array(attempts, _ATTEMPT_TYPE)
            )

    attempt_col = lit(None).cast(from_arrow_type(_ATTEMPT_TYPE)).alias("attempt")
    return (
        recipients_df.repartition(
            connections or spark.sparkContext.defaultParallelism, "file_name"
        )
        .mapInArrow(
            deliver_files, recipients_df.select(*passthrough_cols, attempt_col).schema
        )
        .select(*passthrough_cols, "attempt.*")
        .transform(with_receipt)
    )
