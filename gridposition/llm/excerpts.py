"""Split texts into overlapping excerpts so that identical windows land in the same bucket.

A window's anchor is its lowest-ranked substring of length ``ANCHOR_BYTES`` (a minimizer; Roberts
et al., 2004). It depends only on the window's bytes, and adjacent windows usually share it, so a
run of about twenty windows is shuffled as a single excerpt.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from gridposition.llm.batches import TextBatch, offsets_of, expand_ranges
from gridposition.llm.hashing import DEFAULT_BASE

ANCHOR_BYTES = 16

_RANK_BATCH_SIZE = 1 << 16
_SECOND_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_NUM_LOCATION_FIELDS = 5
_TEXT_COMPRESSION_LEVEL = 5


def compute_window_anchors(data: np.ndarray, window_bytes: int) -> np.ndarray:
    """Return the anchor rank of the window starting at each position of ``data``."""
    anchors = np.empty(max(len(data) - window_bytes + 1, 0), np.uint32)
    for start in range(0, len(anchors), _RANK_BATCH_SIZE):
        min_ranks = _ranks(data[start : start + _RANK_BATCH_SIZE + window_bytes - 1])
        num_covered = 1
        num_candidates = window_bytes - ANCHOR_BYTES + 1
        while step := min(num_covered, num_candidates - num_covered):
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            num_covered += step
        anchors[start : start + _RANK_BATCH_SIZE] = min_ranks
    return anchors


def _ranks(data: np.ndarray) -> np.ndarray:
    """Hash each anchor-length substring. Those starting with a space rank first, for longer runs."""
    words = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)) * np.uint64(
        DEFAULT_BASE
    )
    words ^= words >> np.uint64(32)
    hashes = (words[:-8] * np.uint64(_SECOND_HASH_MULTIPLIER) + words[8:]) >> np.uint64(
        33
    )
    is_non_space = (data[: len(hashes)] != ord(" ")).astype(np.uint32)
    return hashes.astype(np.uint32) | (is_non_space << np.uint32(31))


class Excerpts(NamedTuple):
    """A columnar batch of excerpts. Excerpt ``i`` is ``lengths[i]`` bytes at ``data[starts[i]]``.

    It comes from offset ``positions[i]`` in the document with rank ``ranks[i]``. ``variants[i]``
    distinguishes different texts with the same rank.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    variants: np.ndarray
    positions: np.ndarray
    buckets: np.ndarray

    @classmethod
    def cut(
        cls,
        texts: TextBatch,
        ranks: np.ndarray,
        variants: np.ndarray,
        window_bytes: int,
        batch_bytes: int,
    ) -> Iterator[Self]:
        """Yield excerpts that cover every window of every text exactly once.

        Processes ``batch_bytes`` bytes at a time and uses each excerpt's anchor as its bucket.
        """
        for offset in range(0, len(texts.data) - window_bytes + 1, batch_bytes):
            data = texts.data[offset : offset + batch_bytes + window_bytes - 1]
            yield cls._of_stretch(
                data, texts.offsets - offset, ranks, variants, window_bytes
            )

    @classmethod
    def _of_stretch(
        cls,
        data: np.ndarray,
        text_starts: np.ndarray,
        ranks: np.ndarray,
        variants: np.ndarray,
        window_bytes: int,
    ) -> Self:
        anchors = compute_window_anchors(data, window_bytes)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        for boundaries in (text_starts, text_starts - window_bytes + 1):
            is_boundary[boundaries.clip(0, len(anchors))] = True
        starts, window_counts = _split_long_runs(
            np.flatnonzero(is_boundary), window_bytes
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        excerpts = cls(
            data,
            starts,
            window_counts + window_bytes - 1,
            ranks[text_indices],
            variants[text_indices],
            starts - text_starts[text_indices],
            anchors[starts].astype(np.int64),
        )
        return excerpts.where(starts + window_bytes <= text_starts[text_indices + 1])

    def where(self, selector: np.ndarray) -> Self:
        return type(self)(self.data, *(column[selector] for column in self[1:]))

    def windows(self, window_bytes: int) -> Self:
        """Explode the excerpts into one excerpt per window."""
        window_counts = self.lengths - window_bytes + 1
        exploded = self.where(np.repeat(np.arange(len(window_counts)), window_counts))
        return exploded._replace(
            starts=expand_ranges(self.starts, window_counts),
            lengths=np.full(window_counts.sum(), window_bytes),
            positions=expand_ranges(self.positions, window_counts),
        )


class BlockCodec:
    """Serialises excerpts for a shuffle as blocks of compressed locations and compressed text."""

    def __init__(self, dictionary: bytes) -> None:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._pack_text = zstandard.ZstdCompressor(
            _TEXT_COMPRESSION_LEVEL, zstd_dict
        ).compress
        self._pack_places = zstandard.ZstdCompressor().compress
        self._unpack_text = zstandard.ZstdDecompressor(zstd_dict).decompress
        self._unpack_places = zstandard.ZstdDecompressor().decompress

    def pack(
        self, excerpts: Excerpts, num_groups: int
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Group excerpts by ``bucket % num_groups`` and yield each group's ID and block."""
        order = np.argsort(excerpts.buckets % num_groups, kind="stable")
        group_starts = np.flatnonzero(
            np.diff(excerpts.buckets[order] % num_groups, prepend=-1)
        )
        byte_indices = np.arange(excerpts.lengths.max(initial=1))
        data_view = sliding_window_view(
            np.pad(excerpts.data, (0, len(byte_indices))), len(byte_indices)
        )
        for start, end in pairwise([*group_starts.tolist(), len(order)]):
            group = excerpts.where(order[start:end])
            bucket_quotients = group.buckets // num_groups
            fields = [
                group.lengths,
                group.ranks,
                group.variants,
                group.positions,
                bucket_quotients,
            ]
            table = np.array(fields, "<i8").T.copy()
            table[1:, 1] -= group.ranks[:-1]
            # Transposing turns the high-order bytes into long runs of zeros, which compress well.
            locations = self._pack_places(table.view(np.uint8).T.tobytes())
            text = self._pack_text(
                data_view[group.starts][byte_indices < group.lengths[:, None]]
            )
            yield int(group.buckets[0] % num_groups), locations, text

    def unpack(
        self, group_id: int, num_groups: int, blocks: Sequence[tuple[bytes, bytes]]
    ) -> Excerpts:
        """Deserialise the excerpts in the blocks that ``pack`` produced for ``group_id``."""
        tables = []
        for locations, _ in blocks:
            byte_planes = np.frombuffer(self._unpack_places(locations), np.uint8)
            table = (
                byte_planes.reshape(8 * _NUM_LOCATION_FIELDS, -1).T.copy().view("<i8")
            )
            table[:, 1] = table[:, 1].cumsum()
            tables.append(table)
        lengths, ranks, variants, positions, bucket_quotients = np.concatenate(
            tables
        ).T.copy()
        data = np.frombuffer(
            b"".join(self._unpack_text(text) for _, text in blocks), np.uint8
        )
        starts = offsets_of(lengths)[:-1]
        return Excerpts(
            data,
            starts,
            lengths,
            ranks,
            variants,
            positions,
            bucket_quotients * num_groups + group_id,
        )


def _split_long_runs(
    boundaries: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs between ``boundaries``.

    Runs longer than ``max_length``, which occur in periodic text, are split.
    """
    lengths = np.diff(boundaries)
    split_counts = (lengths + max_length - 1) // max_length
    starts = np.repeat(boundaries[:-1], split_counts) + max_length * expand_ranges(
        0 * split_counts, split_counts
    )
    return starts, np.diff(starts, append=boundaries[-1])
