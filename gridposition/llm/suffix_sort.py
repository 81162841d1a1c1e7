"""Suffix array construction using mergesort with hash-based comparisons.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search on
prefix hashes, then comparing the next byte. A hash collision could misplace a suffix, so the final
order is verified against the bytes, and the sort is retried with another hash base if it is wrong.

Suffixes are truncated to a given depth, since only their first bytes matter for finding duplicates.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridposition.llm.batches import slice_by_size, expand_ranges
from gridposition.llm.hashing import DEFAULT_BASE, PrefixHashes

_PREFIX_BYTES = 16
_VERIFY_BYTES = 4 << 20
_HASH_BATCH_SIZE = 1 << 15
_SLOT_SHIFT = 10


class Suffixes:
    """The suffixes of one buffer. Suffix ``i`` is the ``depths[i]`` bytes at ``starts[i]``."""

    def __init__(self, data: np.ndarray, base: int = DEFAULT_BASE) -> None:
        self._data = data
        self._base = base
        self._hashes = PrefixHashes(data, base)

    def hash(self, starts: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the high 32 bits of each suffix's polynomial hash."""
        hashes = np.empty(len(starts), np.uint32)
        for offset in range(0, len(starts), _HASH_BATCH_SIZE):
            batch = slice(offset, offset + _HASH_BATCH_SIZE)
            full_hashes = self._hashes.between(
                starts[batch], starts[batch] + depths[batch]
            )
            hashes[batch] = full_hashes >> np.uint64(32)
        return hashes

    def seen_earlier(
        self, starts: np.ndarray, depths: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the suffixes that are exact duplicates of a lower-ranked suffix."""
        # A suffix with a unique hash has no duplicate, so leave it out of the suffix array.
        candidates = _find_duplicate_indices(self.hash(starts, depths))
        order, equals_previous = self.sort(starts[candidates], depths[candidates])
        candidates = candidates[order]
        min_ranks = np.minimum.reduceat(
            ranks[candidates], np.flatnonzero(~equals_previous)
        )
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[candidates] = (
            ranks[candidates] > min_ranks[np.cumsum(~equals_previous) - 1]
        )
        return is_duplicate

    def sort(
        self, starts: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and a mask of the entries that equal their predecessor."""
        width = max(int(depths.max(initial=0)) + 1, _PREFIX_BYTES)
        windows = sliding_window_view(
            np.concatenate([self._data, np.zeros(width, np.uint8)]), width
        )
        prefix_order, is_group_start = _sort_by_prefix(windows, starts, depths)
        prefix_ties = np.flatnonzero(~is_group_start)
        hashes, base = self._hashes, self._base
        while True:
            order = _VectorizedMergesort(windows[:, 0], hashes, starts, depths).within(
                prefix_order, is_group_start
            )
            comparisons = _compare_bytes(
                windows, starts, depths, order[prefix_ties - 1], order[prefix_ties]
            )
            if (comparisons <= 0).all():
                equals_previous = np.zeros(len(starts), bool)
                equals_previous[prefix_ties] = comparisons == 0
                return order, equals_previous
            base = (base * DEFAULT_BASE + 2) % (1 << 64)
            hashes = PrefixHashes(self._data, base)


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    bitmap = np.zeros(1 << (32 - _SLOT_SHIFT), bool)
    bitmap[duplicates >> _SLOT_SHIFT] = True
    candidates = np.flatnonzero(bitmap.take(hashes >> _SLOT_SHIFT))
    return candidates[
        duplicates.take(duplicates.searchsorted(hashes[candidates]), mode="clip")
        == hashes[candidates]
    ]


def _sort_by_prefix(
    windows: np.ndarray, starts: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first two 64-bit words, and mark where each new prefix begins."""
    prefixes = windows[starts, :_PREFIX_BYTES] * (
        np.arange(_PREFIX_BYTES) < depths[:, None]
    )
    high_word, low_word = prefixes.view(">u8").astype(np.uint64).T
    order = np.lexsort((low_word, high_word))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(high_word[order]) != 0) | (
        np.diff(low_word[order]) != 0
    )
    return order, is_group_start


def _compare_after_prefix(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp: np.ndarray,
) -> np.ndarray:
    """Return negative, zero or positive where ``left`` sorts before, equal to or after ``right``."""
    min_depths = np.minimum(depths[left], depths[right])
    lcp = np.minimum(lcp, min_depths)
    next_byte_diff = (
        data[starts[left] + lcp].astype(np.int64) - data[starts[right] + lcp]
    )
    return np.where(lcp == min_depths, depths[left] - depths[right], next_byte_diff)


def _compare_bytes(
    windows: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    lcp = np.empty(len(left), np.int64)
    for batch in slice_by_size(np.full(len(left), windows.shape[1]), _VERIFY_BYTES):
        mismatches = windows[starts[left[batch]]] != windows[starts[right[batch]]]
        mismatches[:, -1] = True
        lcp[batch] = mismatches.argmax(axis=1)
    return _compare_after_prefix(windows[:, 0], starts, depths, left, right, lcp)


class _VectorizedMergesort:
    """Bottom-up mergesort that performs all merges of the same width in one vectorized pass."""

    def __init__(
        self,
        data: np.ndarray,
        hashes: PrefixHashes,
        starts: np.ndarray,
        depths: np.ndarray,
    ) -> None:
        self._data = data
        self._hashes = hashes
        self._starts = starts
        self._depths = depths

    def within(self, order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Return a copy of ``order`` sorted within each group."""
        order = order.copy()
        group_starts = np.flatnonzero(is_group_start)
        group_ends = np.append(group_starts[1:], len(order))[: len(group_starts)]
        width = 1
        while (needs_merge := group_ends - group_starts > width).any():
            group_starts = group_starts[needs_merge]
            group_ends = group_ends[needs_merge]
            merge_counts = (group_ends - group_starts + width - 1) // (2 * width)
            left_starts = np.repeat(
                group_starts, merge_counts
            ) + 2 * width * expand_ranges(0 * merge_counts, merge_counts)
            self._merge(
                order,
                left_starts,
                width,
                np.minimum(
                    np.repeat(group_ends, merge_counts), left_starts + 2 * width
                ),
            )
            width *= 2
        return order

    def _merge(
        self, order: np.ndarray, left_starts: np.ndarray, width: int, ends: np.ndarray
    ) -> None:
        """Merge each run of ``width`` entries in place with the next run, bounded by ``ends``."""
        right_starts = left_starts + width
        out_of_order = self._compare(order[right_starts - 1], order[right_starts]) > 0
        left_starts = left_starts[out_of_order]
        right_starts = right_starts[out_of_order]
        ends = ends[out_of_order]
        right_indices = expand_ranges(right_starts, ends - right_starts)
        run_starts = np.repeat(left_starts, ends - right_starts)
        low, high = run_starts.copy(), run_starts + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            sorts_before = (
                self._compare(order[middle], order[right_indices[active]]) <= 0
            )
            low[active[sorts_before]] = middle[sorts_before] + 1
            high[active[~sorts_before]] = middle[~sorts_before]
        # Hash collisions can make the searches inconsistent; the result must stay a permutation.
        right_targets = np.maximum.accumulate(low) + (
            right_indices - run_starts - width
        )
        left_targets = np.setdiff1d(
            expand_ranges(left_starts, ends - left_starts),
            right_targets,
            assume_unique=True,
        )
        order[right_targets], order[left_targets] = (
            order[right_indices],
            order[expand_ranges(left_starts, right_starts - left_starts)],
        )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        starts, depths = self._starts, self._depths
        max_lcp = np.minimum(depths[left], depths[right])
        lcp = self._hashes.common_extension(starts[left], starts[right], max_lcp)
        return _compare_after_prefix(self._data, starts, depths, left, right, lcp)
