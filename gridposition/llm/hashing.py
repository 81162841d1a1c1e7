"""Polynomial rolling hashes with constant-time lookup for any substring."""

import numpy as np

DEFAULT_BASE = 0x9E3779B97F4A7C15

_MODULUS = 1 << 64
_LOW_BITS = 12
_LOW_COUNT = 1 << _LOW_BITS


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(DEFAULT_BASE)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small lookup tables whose products give powers of ``base`` to ``max_exponent``."""
    high = _powers(pow(base, _LOW_COUNT, _MODULUS), (max_exponent >> _LOW_BITS) + 1)
    return high, _powers(base, _LOW_COUNT)


class PrefixHashes:
    """Prefix sums of ``symbol[i] * base ** (i + 1)``, modulo 2 ** 64.

    Equal substrings always have equal hashes. Collisions are rare but possible, so callers that
    need exact matches must also compare the symbols. ``base`` must be odd.
    """

    def __init__(self, symbols: np.ndarray, base: int = DEFAULT_BASE) -> None:
        count = len(symbols)
        terms = np.multiply.outer(*_power_tables(base, count)).ravel()[: count + 1]
        terms[0] = 0
        terms[1:] *= symbols
        self._sums = np.cumsum(terms, out=terms)
        self._high, self._low = _power_tables(pow(base, -1, _MODULUS), count)

    def _shift(self, starts: np.ndarray) -> np.ndarray:
        """Return the inverse powers that normalize hashes at ``starts`` to offset zero."""
        return self._high[starts >> _LOW_BITS] * self._low[starts & (_LOW_COUNT - 1)]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``symbols[start:end]``."""
        return (self._sums[ends] - self._sums[starts]) * self._shift(starts)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, capped at ``limit``.

        Uses binary search on the length, so the cost is logarithmic in ``limit``.
        """
        lengths = limit.copy()
        mismatched = np.flatnonzero(
            self.between(left, left + limit) != self.between(right, right + limit)
        )
        left, right = left[mismatched], right[mismatched]
        left_shift = self._shift(left)
        right_shift = self._shift(right)
        start_diff = self._sums[left] * left_shift - self._sums[right] * right_shift
        low = np.zeros(len(mismatched), np.int64)
        high = limit[mismatched]
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            end_diff = (
                self._sums[left + mid] * left_shift
                - self._sums[right + mid] * right_shift
            )
            equal = end_diff == start_diff
            low = np.where(equal, mid, low)
            high = np.where(equal, high, mid)
        lengths[mismatched] = low
        return lengths
