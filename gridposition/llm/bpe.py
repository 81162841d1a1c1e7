"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. Each piece is recursively
split in half down to small leaves, and adjacent encodings are joined by re-encoding a window around
their boundary. Words share most of their halves, so those encodings are memoized.

Why a window is sufficient: define two tokens as compatible if encoding their bytes yields the same
two tokens. A sequence is a valid encoding if and only if all adjacent pairs are compatible, because
the first merge to cross a boundary in the full sequence would also occur in that pair alone. Once
re-encoding leaves the window's outermost tokens unchanged, every pair inside, outside and across
its edges is therefore compatible, and no token outside the window can change.
"""

from collections.abc import Mapping
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from gridposition.llm.batches import TextBatch, add_arrow_columns
from gridposition.llm.chunk_cache import (
    SPLIT_PATTERN,
    TOKENIZER_BATCH_BYTES,
    ChunkCache,
    WorkerLocal,
    is_plain_word,
)

Tokens = tuple[bytes, ...]

_LEAF_BYTES = 4
_LEAF_TOKENS = 2048
_MAX_CACHED_BYTES = 16
_MAX_CACHE_ENTRIES = 1 << 16
_NO_RANK = 1 << 29
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


class TreeEncoder:
    """BPE encoder that merges the lowest-ranked adjacent pair first, breaking ties leftmost."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        # This regex engine's Unicode tables match tiktoken's; `regex` recognizes more letters.
        self._matches = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._merge_short = lru_cache(_MAX_CACHE_ENTRIES)(self._merge_by_scan)
        self._reduce_short = lru_cache(_MAX_CACHE_ENTRIES)(self.reduce)

    def encode(self, text: str) -> list[int]:
        """Pre-tokenize ``text`` and return its token IDs. Pieces in the vocabulary are not split."""
        matches = (
            [text]
            if is_plain_word(text)
            else [match for match, _ in self._matches(text)]
        )
        return [
            self._ranks[token]
            for piece in map(str.encode, matches)
            for token in ((piece,) if piece in self._ranks else self.reduce(piece))
        ]

    def reduce(self, piece: bytes) -> Tokens:
        """Tokenize a piece by recursively encoding its halves and joining the results."""
        if len(piece) <= _LEAF_BYTES:
            return self._merge_by_scan(piece)
        # Split at the power of two nearest the middle, a token boundary in long runs of one byte.
        middle = 1 << (len(piece) // 3).bit_length()
        reduce = (
            self._reduce_short if len(piece) <= 2 * _MAX_CACHED_BYTES else self.reduce
        )
        return self.join(reduce(piece[:middle]), reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings, doubling each side of the boundary window until its edge is stable."""
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            window = b"".join(left[-left_width:] + right[:right_width])
            merge = (
                self._merge_short
                if len(window) <= _MAX_CACHED_BYTES
                else self._merge_by_heap
            )
            window_tokens = merge(window)
            left_stable = (
                left_width >= len(left) or window_tokens[0] == left[-left_width]
            )
            right_stable = (
                right_width >= len(right) or window_tokens[-1] == right[right_width - 1]
            )
            if left_stable and right_stable:
                return left[:-left_width] + window_tokens + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2

    def _merge_by_scan(self, data: bytes) -> Tokens:
        """Apply BPE merges by linear scan, for leaves and short boundary windows."""
        get_rank = self._ranks.get
        tokens = [_SINGLE_BYTES[byte] for byte in data]
        ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            tokens[i] = merged = tokens[i] + tokens.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(tokens[i - 1] + merged, _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(merged + tokens[i + 1], _NO_RANK)
        return tuple(tokens)

    def _merge_by_heap(self, data: bytes) -> Tokens:
        """Apply BPE merges with a min-heap, for long windows where scanning would be quadratic."""
        get_rank, size = self._ranks.get, len(data)
        # ``ends[i]`` is the end offset of the token starting at ``i``, or 0 if ``i`` is mid-token.
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if start < middle < end == ends[middle]:
                ends[start], ends[middle], starts[end] = end, 0, start
                if (
                    start > 0
                    and (rank := get_rank(data[starts[start] : end])) is not None
                ):
                    heappush(heap, (rank, starts[start], end))
                if (
                    end < size
                    and (rank := get_rank(data[start : ends[end]])) is not None
                ):
                    heappush(heap, (rank, start, ends[end]))
        return tuple([data[start:end] for start, end in enumerate(ends) if end])


class ByteLevelBpe:
    """Encodes and decodes columns with a fixed vocabulary, without special tokens or a shuffle.

    All rows are preserved, including duplicates. Output columns replace any of the same name.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
        id_to_token = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for unknown IDs.
        vocab = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
        )
        self._spellings = spark.sparkContext.broadcast(vocab)
        self._encoder = WorkerLocal(
            spark, lambda: ChunkCache(TreeEncoder(broadcast_ranks.value).encode)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, the encoding of the full ``text``. Null or empty text yields no tokens."""

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            return [self._encoder.get().encode_texts(texts)]

        return add_arrow_columns(
            docs, ["text"], "token_ids array<int>", encode_batch, TOKENIZER_BATCH_BYTES
        )

    def decode(self, df: DataFrame, into: str = "decoded") -> DataFrame:
        """Decode each ``token_ids`` array into the binary column named by ``into``.

        The output is binary because a slice of an encoding may end mid-character. A null array
        decodes to empty bytes. An array containing a null or unknown ID decodes to null.
        """
        return add_arrow_columns(
            df, ["token_ids"], f"`{into}` binary", lambda ids: [self._spell(ids)]
        )

    def round_trip(self, docs: DataFrame, into: str = "decoded") -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""

        def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, list[bytes | None]]:
            ids = self._encoder.get().encode_texts(texts)
            return ids, self._spell(ids)

        output_ddl = f"token_ids array<int>, `{into}` binary"
        return add_arrow_columns(
            docs, ["text"], output_ddl, round_trip_batch, TOKENIZER_BATCH_BYTES
        )

    def _spell(self, id_arrays: pa.ListArray) -> list[bytes | None]:
        vocab = self._spellings.value
        id_arrays = id_arrays.fill_null([])
        unknown_id = len(vocab) - 1
        ids = id_arrays.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        offsets = id_arrays.offsets.to_numpy()
        tokens_per_row = (
            tokens[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        )
        return [None if row.null_count else _concatenate(row) for row in tokens_per_row]


def _concatenate(tokens: pa.Array) -> bytes:
    if len(tokens) <= _LEAF_TOKENS:
        return TextBatch.of(tokens).data.tobytes()
    middle = len(tokens) // 2
    return _concatenate(tokens[:middle]) + _concatenate(tokens[middle:])
