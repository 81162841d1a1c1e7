"""File host clients for report delivery. Logins and uploads run on the executors."""

import json
import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from typing import Any, Protocol
from urllib.parse import urlencode
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridposition.operators.groups import top_n_per_group
from gridposition.storage.task_files import read_blocks, get_file_size, write_blocks
from gridposition.transport import http_post, attempts_with_backoff

# Upload response status indicating that the file was accepted.
SUCCESS = "success"

Recipient = Mapping[str, Any]


@dataclass(frozen=True)
class Credentials:
    """Upload credentials, excluded from ``repr`` to keep them out of logs and tracebacks."""

    access_token: str = field(repr=False)
    account_id: str = field(repr=False)


class FileHost(Protocol):
    """Transport interface for report delivery. ``recipient`` is the trader's full row."""

    @property
    def destination(self) -> str:
        """Identifier of the upload target. Accepted files are tracked per destination."""

    def log_in(self, recipient: Recipient) -> str | None:
        """Log in and return the JSON response with ``data.access_token`` and ``data.account_id``."""

    def upload(
        self, recipient: Recipient, credentials: Credentials, file_name: str, path: str
    ) -> str | None:
        """Upload ``path`` as ``file_name``; the JSON response has ``_status`` and ``_datetime``."""


@dataclass(frozen=True)
class HttpFileHost:
    """A host with a login endpoint and a multipart upload endpoint.

    Attributes:
        key_variables: Names of the executor environment variables that hold the two API keys.
            This keeps the keys out of query plans, task closures and URLs.
        post: Sends a single POST request. Override it to configure a proxy or certificates.
    """

    login_url: str
    upload_url: str
    key_variables: tuple[str, str] = (
        "GRIDPOSITION_HOST_KEY1",
        "GRIDPOSITION_HOST_KEY2",
    )
    folder_id: str = ""
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    post: Callable[[str, Iterable[bytes], Mapping[str, str]], tuple[int, str]] = (
        http_post
    )

    @property
    def destination(self) -> str:
        return f"{self.upload_url}#{self.folder_id}"

    def log_in(self, recipient: Recipient) -> str | None:
        key1, key2 = (os.environ[name] for name in self.key_variables)
        form = urlencode({"key1": key1, "key2": key2}).encode()
        content_type = "application/x-www-form-urlencoded"
        return self._send(self.login_url, content_type, len(form), lambda: [form])

    def upload(
        self, recipient: Recipient, credentials: Credentials, file_name: str, path: str
    ) -> str | None:
        boundary = uuid4().hex
        part_header = f"--{boundary}\r\nContent-Disposition: form-data; name="
        fields = {
            "access_token": credentials.access_token,
            "account_id": credentials.account_id,
            "folder_id": self.folder_id,
        }
        body_prefix = (
            "".join(
                f'{part_header}"{key}"\r\n\r\n{value}\r\n'
                for key, value in fields.items()
            )
            + f'{part_header}"upload_file"; filename="{file_name}"\r\nContent-Type: text/csv\r\n\r\n'
        ).encode()
        body_suffix = f"\r\n--{boundary}--\r\n".encode()
        return self._send(
            self.upload_url,
            f"multipart/form-data; boundary={boundary}",
            len(body_prefix) + get_file_size(path) + len(body_suffix),
            lambda: chain([body_prefix], read_blocks(path), [body_suffix]),
        )

    def _send(
        self,
        url: str,
        content_type: str,
        content_length: int,
        body_factory: Callable[[], Iterable[bytes]],
    ) -> str | None:
        """Send a POST request, retrying with backoff on connection errors, HTTP 429 and 5xx."""
        headers = {"Content-Type": content_type, "Content-Length": str(content_length)}
        response_body = None
        for attempt in attempts_with_backoff(self.max_attempts, self.backoff_seconds):
            try:
                status, response_body = self.post(url, body_factory(), headers)
            except OSError:
                if attempt == self.max_attempts:
                    raise
                continue
            if status < 500 and status != 429:
                break
        return response_body


@dataclass(frozen=True)
class FolderHost:
    """A host that writes to a shared directory, used as a recipient drop folder or for dry runs.

    Attributes:
        folder: A URI, or a path on the session's default file system.
    """

    folder: str

    @property
    def destination(self) -> str:
        return self.folder

    def log_in(self, recipient: Recipient) -> str:
        return json.dumps({"data": {"access_token": "", "account_id": ""}})

    def upload(
        self, recipient: Recipient, credentials: Credentials, file_name: str, path: str
    ) -> str:
        write_blocks(f"{self.folder}/{file_name}", read_blocks(path))
        now = f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}"
        return json.dumps({"_status": SUCCESS, "_datetime": now})


class RecordedHost:
    """A host that replays each trader's latest recorded responses, for offline dry runs."""

    destination = "rehearsal"

    @staticmethod
    def recipients(traders_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Left join traders to their latest responses, so each row carries the data to replay."""
        order_by = [desc("sent_at"), desc("attempt_id")]
        latest_df = top_n_per_group(responses_df, ["trader_id"], order_by, 1)
        return traders_df.join(
            latest_df.select("trader_id", "auth_body", "upload_body"),
            "trader_id",
            "left",
        )

    def log_in(self, recipient: Recipient) -> str | None:
        return recipient["auth_body"]

    def upload(
        self, recipient: Recipient, credentials: Credentials, file_name: str, path: str
    ) -> str | None:
        return recipient["upload_body"]
