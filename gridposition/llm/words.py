"""Vectorized word tokenization for batches of text.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z is lowercased,
so the result is independent of the locale and Unicode version, and byte offsets stay valid.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from gridposition.llm.batches import TextBatch
from gridposition.llm.hashing import PrefixHashes, mix64

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """Word offsets and hashes for a batch of texts.

    Text ``i`` contains the words at indices ``firsts[i]`` up to, but excluding, ``firsts[i + 1]``.
    """

    normalised: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Tokenize a string column into words. Null values produce no words."""
        data, offsets = TextBatch.of(column)
        normalised = data.tobytes().translate(_NORMALIZATION_TABLE)
        byte_values = np.frombuffer(normalised, np.uint8)
        is_word_byte = byte_values != _SPACE
        continues_word = np.zeros(len(byte_values) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        hashes = mix64(PrefixHashes(byte_values).between(starts, ends))
        return cls(
            normalised, offsets, starts, ends, hashes, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def phrase(self, start: int, count: int) -> bytes:
        """Join ``count`` words of one text with single spaces, from word index ``start``."""
        return b" ".join(
            self.normalised[self.starts[start] : self.ends[start + count - 1]].split()
        )
