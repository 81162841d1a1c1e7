"""Fault injection helpers for failing a job at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from gridposition.storage.folders import Folder
from gridposition.storage.tables import Table


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Fail the job after it writes rows for ``table`` but before it commits them.

    The first ``after`` commits to that table succeed.
    """
    original_create_text = Folder.create_text
    commit_counter = count()

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).name == table and next(commit_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_active_files_by_day(table: Table) -> dict[str, set[str]]:
    """Return the active data files by ``trade_date``, to check which partitions a job rewrote."""
    files = {}
    for path in table.read().inputFiles():
        files.setdefault(Path(path).parent.name.removeprefix("trade_date="), set()).add(
            path
        )
    return files
