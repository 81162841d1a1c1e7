"""Cache tokenisation results so that each distinct word is encoded only once.

Byte-level BPE never merges across matches of its split pattern. Texts are therefore split at
guaranteed match boundaries, and each distinct chunk is encoded independently.
"""

from collections.abc import Callable
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from gridposition.llm.batches import TextBatch, offsets_of
from gridposition.llm.hashing import PrefixHashes

# The GPT-2 family's pre-tokenisation pattern. The chunk boundaries below are safe for this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have a higher share of duplicate words.
TOKENIZER_BATCH_BYTES = 4 << 20
# Holds about two million words.
CACHE_BYTES = 96 << 20

_ENCODE_BATCH_SIZE = 1024
_ID_BYTES = 4
_OTHER, _BLANK, _MARK, _ALPHANUMERIC = range(4)


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isalnum():
        return _ALPHANUMERIC
    if character.isspace():
        return _BLANK
    return _MARK if 0x21 <= byte <= 0x7E else _OTHER


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WorkerLocal:
    """A value that is lazily initialised once per Python worker and reused across tasks.

    If an executor is lost, the value is simply rebuilt.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], Any]) -> None:
        # A worker unpickles a broadcast variable once and releases it when its job finishes.
        self._slot = spark.sparkContext.broadcast([])
        self._make = factory

    def get(self) -> Any:
        if not self._slot.value:
            self._slot.value.append(self._make())
        return self._slot.value[0]


def chunk_offsets(texts: TextBatch) -> np.ndarray:
    """Return the offsets of text boundaries and of positions that no match can span.

    A match never continues from an alphanumeric character to punctuation or whitespace, or from
    non-whitespace to whitespace.
    """
    byte_classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASSES), np.uint8
    )
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = (byte_classes[:-1] > byte_classes[1:]) & (
        byte_classes[1:] != _OTHER
    )
    # These lead bytes start the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    lead_bytes = texts.data[:-2]
    is_boundary[2:-1] |= (
        (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF) & (byte_classes[2:] == _BLANK)
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def is_plain_word(chunk: str) -> bool:
    """Check whether a chunk is only letters after an optional space, and so needs no splitting."""
    return chunk.removeprefix(" ").isalpha()


class ChunkCache:
    """Encodes texts, calling ``encode`` only for chunks that are not already cached.

    Entries are stored in flat arrays, which use a third of the memory of a dict. Lookups are by
    hash, followed by a byte comparison to rule out collisions.
    """

    def __init__(
        self, encode: Callable[[str], list[int]], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._chunks = self._ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes
            for array in (self._chunks, self._ids, self._hashes, self._entries)
        )

    def encode_texts(self, column: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. A null text produces an empty list."""
        texts = TextBatch.of(column)
        offsets = chunk_offsets(texts)
        chunks = TextBatch(texts.data, offsets).to_arrow().dictionary_encode()
        ids = TextBatch.of(
            self._packed_ids(chunks.dictionary.cast(pa.binary())).take(chunks.indices)
        )
        id_offsets = ids.offsets[np.searchsorted(offsets, texts.offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids.data.view(np.int32)
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token IDs of each distinct chunk as packed 32-bit integers."""
        while self.nbytes > self._max_bytes:
            self._forget_newer_half()
        data, offsets = TextBatch.of(chunks)
        hashes = PrefixHashes(data).between(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        chunks, hashes = chunks.take(order), hashes[order]
        positions = self._hashes.searchsorted(hashes)
        entries = np.zeros(len(chunks), np.int32)
        misses = np.arange(len(chunks))
        if len(self._entries):
            entries = self._entries.take(positions, mode="clip")
            misses = np.flatnonzero(pc.not_equal(self._chunks.take(entries), chunks))
        entries[misses] = self._append(chunks.take(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        entries[order] = entries.copy()
        return self._ids.take(entries)

    def _append(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache new chunks, and return their entry indices."""
        id_arrays = [self._ids]
        for start in range(0, len(chunks), _ENCODE_BATCH_SIZE):
            batch = chunks[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            encoded = [self._encode(chunk.decode(errors="replace")) for chunk in batch]
            ids = np.fromiter(chain.from_iterable(encoded), np.int32)
            offsets = offsets_of(list(map(len, encoded))) * _ID_BYTES
            id_arrays.append(
                TextBatch(ids.view(np.uint8), offsets).to_arrow().cast(pa.binary())
            )
        self._ids, self._chunks = pa.concat_arrays(id_arrays), pa.concat_arrays(
            [self._chunks, chunks]
        )
        return np.arange(len(self._ids) - len(chunks), len(self._ids))

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        num_retained = len(self._chunks) // 2
        is_retained = self._entries < num_retained
        self._chunks, self._ids = self._chunks[:num_retained], self._ids[:num_retained]
        self._hashes, self._entries = (
            self._hashes[is_retained],
            self._entries[is_retained],
        )
