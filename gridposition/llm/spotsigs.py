"""Document fingerprinting with spot signatures.

See Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). A signature is a common word, the anchor, plus a chain of the content words
that follow it. Anchors are frequent in prose and rare in menus and tables, so a fingerprint mostly
reflects a page's main content rather than its boilerplate.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    greatest,
    least,
    lower,
    lpad,
    shiftright,
    size,
    transform,
    when,
)

from gridposition.llm.batches import TextBatch, add_arrow_columns
from gridposition.llm.hashing import mix64
from gridposition.llm.words import Words

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be"
    " der die das ein eine ist sind"
    " le la les un une est sont"
    " el los las una es son"
)
# Other function words in the same languages. Chains skip both these and anchors.
FUNCTION_WORDS = (
    "and or not of to in on at by for from with as it that this"
    " und oder nicht den dem des von zu im mit auf für sich als auch"
    " et ou pas de du au aux en dans par pour sur avec que qui"
    " y o no del al con por para se su lo"
)


@dataclass(frozen=True)
class SpotSignatures:
    """Spot signature extractor.

    A chain takes every ``spot_distance``-th content word, up to ``chain_length`` words or the end
    of the text. If none of the previous ``longest_gap`` words is an anchor, every word starts a
    chain, so lists, short texts and other languages also get fingerprints.
    """

    anchors: str = ANCHORS
    function_words: str = FUNCTION_WORDS
    spot_distance: int = 1
    chain_length: int = 3
    longest_gap: int = 24

    def of(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's sorted signatures, each a 31-bit hash followed by an occurrence index.

        The occurrence index turns the multiset into a set. A text without words has its checksum
        as its only signature, and a null or empty text has none.
        """
        words = Words.of(texts)
        text_indices, hashes = self._chains(words)
        data, offsets = TextBatch.of(texts)
        wordless_indices = np.flatnonzero((words.counts == 0) & (np.diff(offsets) > 0))
        checksums = [
            zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in wordless_indices
        ]
        text_indices = np.concatenate([text_indices, wordless_indices])
        hashes = np.concatenate([hashes, np.array(checksums, np.int64) >> 1])

        keys = np.sort(text_indices << 32 | hashes)
        positions = np.arange(len(keys))
        occurrences = positions - np.maximum.accumulate(
            positions * (np.diff(keys, prepend=-1) != 0)
        )
        list_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), keys << 32 | occurrences
        )

    def _chains(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every chain."""
        text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        positions = np.arange(len(text_indices))
        is_anchor = _in_vocabulary(words, self.anchors)
        latest_anchor = np.maximum.accumulate(np.where(is_anchor, positions, -1))
        lookback_start = np.maximum(
            words.firsts[text_indices], positions - self.longest_gap
        )
        chain_starts = np.flatnonzero(is_anchor | (latest_anchor < lookback_start))

        is_content = ~is_anchor & ~_in_vocabulary(words, self.function_words)
        content_hashes = np.append(words.hashes[is_content], np.uint64(0))
        content_offsets = np.concatenate([[0], np.cumsum(is_content)])
        content_ends = content_offsets[words.firsts[text_indices[chain_starts] + 1]]
        hashes = words.hashes[chain_starts]
        for step in range(1, self.chain_length + 1):
            next_indices = (
                content_offsets[chain_starts + 1] + step * self.spot_distance - 1
            )
            hashes = (
                mix64(hashes)
                + content_hashes[
                    np.where(next_indices < content_ends, next_indices, -1)
                ]
            )
        return text_indices[chain_starts], (mix64(hashes) >> np.uint64(33)).astype(
            np.int64
        )


def _in_vocabulary(words: Words, vocabulary: str) -> np.ndarray:
    vocabulary_hashes = pa.array(Words.of(pa.array([vocabulary])).hashes)
    return pc.is_in(words.hashes, vocabulary_hashes).to_numpy(zero_copy_only=False)


def add_signatures(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    scheme: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Add signature columns computed over whole texts, without a shuffle.

    ``columns`` maps each text column to its output column, by default ``text`` to ``signatures``;
    an existing column of that name is replaced. Identical texts get identical signatures, a null
    or empty text gets none, and all rows are preserved.
    """
    columns = columns or {"text": "signatures"}
    output_schema = ", ".join(f"`{name}` array<long>" for name in columns.values())
    return add_arrow_columns(
        docs, list(columns), output_schema, lambda *texts: list(map(scheme.of, texts))
    )


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format the signatures as one string, with eight hex digits per signature."""
    hex_hashes = transform(signatures, lambda x: lpad(F.hex(shiftright(x, 32)), 8, "0"))
    return lower(array_join(hex_hashes, ""))


def multiset_jaccard(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the multiset Jaccard similarity of two signature arrays, or 1 if both are empty.

    The similarity cannot exceed the ratio of their sizes. If that ratio is below ``threshold``,
    the comparison is skipped and the result is 0.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    overlap = size(array_intersect(left, right))
    # Bind the overlap to a lambda variable via a one-element array so it is computed only once.
    jaccard = transform(
        array(overlap), lambda count: count / (min_size + max_size - count)
    )[0]
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size >= threshold, jaccard)
        .otherwise(0.0)
    )
