"""HTTP requests and the pauses between their attempts. Everything here runs inside tasks."""

import json
import time
from collections.abc import Iterable, Iterator, Mapping
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# The status that is logged when no answer arrives at all.
NO_RESPONSE_STATUS = 0

_TIMEOUT_SECONDS = 300


def attempts_with_backoff(max_attempts: int, backoff_seconds: float) -> Iterator[int]:
    """Count attempts from 1, with a pause before each retry that doubles every time."""
    for retries in range(max_attempts):
        if retries:
            time.sleep(backoff_seconds * 2 ** (retries - 1))
        yield retries + 1


def http_download(url: str) -> tuple[int, bytes | None]:
    """The status and content of one GET request; a failure of any kind has no content."""
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as reply:
            return reply.status, reply.read()
    except HTTPError as refusal:
        return refusal.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


def http_get(url: str) -> tuple[int, str | None]:
    """The status and text of one GET request; content that is not UTF-8 counts as none."""
    status, content = http_download(url)
    try:
        return status, None if content is None else content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return status, None


def http_post(
    url: str, body: Iterable[bytes], headers: Mapping[str, str]
) -> tuple[int, str]:
    """The status and text of the reply to one POST request."""
    try:
        with urlopen(
            Request(url, body, dict(headers)), timeout=_TIMEOUT_SECONDS
        ) as reply:
            return reply.status, reply.read().decode(errors="replace")
    except HTTPError as refusal:
        return refusal.code, refusal.read().decode(errors="replace")


def parse_json_object(body: str | bytes | None) -> dict | None:
    """The members of a body that is one well-formed JSON object; None for any other body."""
    try:
        value = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
