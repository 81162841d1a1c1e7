"""Find compressed streams embedded in binary data and decompress them up to a size limit."""

import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import zstandard

_MAX_DECODER_MEMORY = 128 << 20
# Small input chunks let a corrupt stream still yield the content before the corrupt chunk.
_INPUT_CHUNK_BYTES = 256


class _ZstdDecoder:
    """Adapts zstandard to the standard library's decompressor interface.

    The underlying decoder has no output limit, but one input chunk expands to at most 8 MB.
    """

    def __init__(self) -> None:
        self._decoder = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, chunk: bytes, max_length: int) -> bytes:
        content = self._decoder.decompress(chunk)
        self.eof, self.unused_data = self._decoder.eof, self._decoder.unused_data
        return content[:max_length]


# Magic bytes of each format. Keeping the first byte outside the group speeds up the search.
STREAM_MAGIC_PATTERN = re.compile(
    rb"\x1f(?P<gzip>\x8b\x08)"
    rb"|\x78(?P<zlib>[\x01\x5e\x9c\xda])"
    rb"|\x28(?P<zstd>\xb5\x2f\xfd)"
    rb"|B(?P<bzip2>Zh[1-9])"
    rb"|\xfd(?P<xz>7zXZ\x00)"
)
_DECODERS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "zstd": _ZstdDecoder,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=_MAX_DECODER_MEMORY),
}


class DecompressedStream(NamedTuple):
    """A decompressed stream. If it is not ``complete``, ``end`` is where the decoder stopped."""

    format: str
    start: int
    end: int
    content: bytes
    complete: bool


def find_streams(data: bytes, max_bytes: int) -> Iterator[DecompressedStream]:
    """Yield every non-empty stream in order, in time linear in the size of ``data``.

    A stream that reaches ``max_bytes`` is truncated and assumed to extend to the end of ``data``.
    """
    position = 0
    while match := STREAM_MAGIC_PATTERN.search(data, position):
        stream = _decompress_stream(match.lastgroup, data, match.start(), max_bytes)
        if len(stream.content) >= max_bytes:
            yield stream._replace(end=len(data))
            return
        if stream.content:
            yield stream
        position = (
            stream.end
            if stream.complete
            else max(match.end(), stream.end - _INPUT_CHUNK_BYTES)
        )


def _decompress_stream(
    codec: str, data: bytes, start: int, max_bytes: int
) -> DecompressedStream:
    decoder = _DECODERS[codec]()
    content = bytearray()
    end = start
    with suppress(zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
        while end < len(data) and len(content) < max_bytes and not decoder.eof:
            chunk = data[end : end + _INPUT_CHUNK_BYTES]
            end += len(chunk)
            content += decoder.decompress(chunk, max_bytes - len(content))
    return DecompressedStream(
        codec, start, end - len(decoder.unused_data), bytes(content), decoder.eof
    )
