"""File I/O for Python tasks on executors, where the Hadoop client is unavailable.

Tasks do not know the session's default file system, so pass paths from ``Folder.qualified``.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from io import BytesIO
from uuid import uuid4

from pyarrow import NativeFile, fs

_BLOCK_BYTES = 1 << 20


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def get_file_size(path: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).size


def list_directory(folder: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def list_files_recursive(folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the relative path and info of every file under ``folder``, including hidden files."""
    filesystem, fs_path = _resolve_filesystem(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True)):
        if entry.is_file:
            yield posixpath.relpath(entry.path, fs_path), entry


def read_blocks(path: str) -> Iterator[bytes]:
    """Yield the file's contents one block at a time."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block


def read_ranges(path: str, ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each ``(offset, size)``, coalescing contiguous ranges into one read."""
    coalesced_ranges: list[tuple[int, list[int]]] = []
    previous_end = None
    for offset, size in ranges:
        if offset != previous_end:
            coalesced_ranges.append((offset, []))
        coalesced_ranges[-1][1].append(size)
        previous_end = offset + size
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        for offset, sizes in coalesced_ranges:
            yield from map(BytesIO(file.read_at(sum(sizes), offset)).read, sizes)


@contextmanager
def writing(path: str) -> Iterator[NativeFile]:
    """Open a temporary file that is renamed to ``path`` on success, so task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BLOCK_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def write_blocks(path: str, blocks: Iterable[bytes]) -> None:
    """Write ``blocks`` to ``path`` atomically, using ``writing``."""
    with writing(path) as stream:
        stream.writelines(blocks)
