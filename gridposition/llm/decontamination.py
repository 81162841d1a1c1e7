"""Detect and remove benchmark passages in training documents.

The hashes of the benchmark's word n-grams are broadcast and each document n-gram is looked up in
them, so the corpus is never shuffled. Hash matches are verified by comparing the actual words.
Word splitting is defined in ``gridposition.llm.words``.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from gridposition.llm.batches import add_arrow_columns, to_byte_strings, expand_ranges
from gridposition.llm.columns import unpack_columns, pack_other_columns
from gridposition.llm.hashing import PrefixHashes
from gridposition.llm.spans import SPANS_TYPE, Span, merge_spans, split_around_spans
from gridposition.llm.words import Words
from gridposition.storage.scratch import checkpoint_to_parquet

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20
# Maximum benchmark text per broadcast. The resulting index is about ten times larger.
SHARD_BYTES = 16 << 20

_WORD_HASH_BASE = 0xD6E8FEB86659FD93
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_words {SPANS_TYPE}, item_ids array<string>"
)


class NgramIndex(NamedTuple):
    """An index of the word n-grams in a set of benchmark items, sorted by hash."""

    item_ids: list[str | None]
    words: Words
    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: list[int]
    occupied: np.ndarray

    @classmethod
    def build(
        cls, item_ids: list[str | None], texts: pa.Array, window_words: int
    ) -> Self:
        words = Words.of(texts)
        ngram_sizes = np.minimum(words.counts, window_words)
        ngram_counts = np.where(ngram_sizes > 0, words.counts - ngram_sizes + 1, 0)
        starts = expand_ranges(words.firsts[:-1], ngram_counts)
        lengths = np.repeat(ngram_sizes, ngram_counts)
        hashes = PrefixHashes(words.hashes, _WORD_HASH_BASE).between(
            starts, starts + lengths
        )
        order = np.argsort(hashes)
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[_slots(hashes, occupied)] = True
        sorted_ngrams = hashes[order], starts[order], lengths[order]
        return cls(
            item_ids, words, *sorted_ngrams, np.unique(lengths).tolist(), occupied
        )

    def occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, Span, frozenset[str | None]]]:
        """Yield the text index, word span and item IDs of each verified match in ``words``."""
        prefix_hashes = PrefixHashes(words.hashes, _WORD_HASH_BASE)
        items_by_phrase: dict[bytes, frozenset[str | None]] = {}
        for length in self.distinct_lengths:
            starts = expand_ranges(
                words.firsts[:-1], np.maximum(words.counts - length + 1, 0)
            )
            hashes = prefix_hashes.between(starts, starts + length)
            hits = self._known(hashes)
            starts, hashes = starts[hits], hashes[hits]
            text_indices = words.text_of(starts).tolist()
            for text_idx, start, ngram_hash in zip(
                text_indices, starts.tolist(), hashes, strict=True
            ):
                phrase = words.phrase(start, length)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(phrase, ngram_hash)
                if items_by_phrase[phrase]:
                    local_start = start - int(words.firsts[text_idx])
                    yield text_idx, (
                        local_start,
                        local_start + length,
                    ), items_by_phrase[phrase]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the ``hashes`` that are present in the index.

        The ``occupied`` table filters out most misses before the binary search.
        """
        candidates = np.flatnonzero(self.occupied[_slots(hashes, self.occupied)])
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]

    def _items_with(
        self, phrase: bytes, ngram_hash: np.uint64
    ) -> frozenset[str | None]:
        candidates = range(
            self.hashes.searchsorted(ngram_hash),
            self.hashes.searchsorted(ngram_hash, "right"),
        )
        return frozenset(
            self.item_ids[self.words.text_of(self.firsts[ngram_idx])]
            for ngram_idx in candidates
            if self.words.phrase(self.firsts[ngram_idx], self.lengths[ngram_idx])
            == phrase
        )


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each ``text`` with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item.
    Every document word inside a matching n-gram counts as a hit. The added columns are ``n_words``,
    ``n_hit``, ``hit_words`` (merged ranges of 0-based word indices), ``item_ids`` (distinct, sorted
    strings) and ``contaminated``. They overwrite existing columns with the same names.

    Null document and benchmark texts have no words, and an empty benchmark matches nothing. An item
    with a null ID still produces hits but is omitted from ``item_ids``. All document rows are
    preserved and evaluated independently.

    The benchmark is broadcast in shards of at most ``shard_bytes`` (or a single item, if that is
    larger). Each additional shard requires another pass over the documents.
    """
    empty_hit_cols = {
        "hit_words": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    scanned_df = docs.withColumns(empty_hit_cols)
    for shard_idx, shard in enumerate(_split_into_shards(benchmark, shard_bytes)):
        previous_df = (
            checkpoint_to_parquet(scanned_df, "benchmark-hits")
            if shard_idx
            else scanned_df
        )
        scanned_df = _add_hits(previous_df, shard, window_words)
    hit_count = col("n_hit")
    return scanned_df.withColumn(
        "contaminated", (hit_count > 0) & (hit_count * words_per_hit >= col("n_words"))
    )


def _split_into_shards(
    benchmark: DataFrame, shard_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively bisect the items by hash until each shard fits ``shard_bytes`` or is one item."""
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_items, total_bytes = items_df.agg(count("*"), F.sum(row_bytes)).first()
    if num_items <= 1 or total_bytes <= shard_bytes:
        yield items_df
        return
    in_upper_half = xxhash64(lit(depth), to_json(struct("item_id", "text"))) >= 0
    for predicate in (in_upper_half, ~in_upper_half):
        yield from _split_into_shards(items_df.where(predicate), shard_bytes, depth + 1)


def _add_hits(docs: DataFrame, shard: DataFrame, window_words: int) -> DataFrame:
    """Merge the hits from one benchmark shard into the existing hit columns."""
    items = shard.toArrow()
    item_texts = items["text"].combine_chunks()
    shard_index = NgramIndex.build(
        items["item_id"].to_pylist(), item_texts, window_words
    )
    # Convert to plain tuples so that workers can unpickle the index without this package.
    index_tuple = tuple(shard_index._replace(words=tuple(shard_index.words)))
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index_tuple)

    def scan_batch(texts: pa.Array, hit_words: pa.Array, item_ids: pa.Array) -> tuple:
        index = NgramIndex(*broadcast_index.value)
        index = index._replace(words=Words(*index.words))
        words = Words.of(texts)
        hit_spans = [
            [(span["start"], span["end"]) for span in spans]
            for spans in hit_words.to_pylist()
        ]
        id_lists = item_ids.to_pylist()
        id_sets_by_text = defaultdict(set)
        for text_idx, ngram_span, matched_ids in index.occurrences(words):
            hit_spans[text_idx].append(ngram_span)
            id_sets_by_text[text_idx].add(matched_ids)
        for text_idx, matched_ids in id_sets_by_text.items():
            hit_spans[text_idx] = merge_spans(hit_spans[text_idx])
            id_lists[text_idx] = sorted(
                set(id_lists[text_idx]).union(*matched_ids) - {None}
            )
        hit_counts = [sum(end - start for start, end in spans) for spans in hit_spans]
        return words.counts, hit_counts, hit_spans, id_lists

    return add_arrow_columns(
        docs, ["text", "hit_words", "item_ids"], _HITS_SCHEMA, scan_batch
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged."""
    flagged_df = find_contamination(
        pack_other_columns(docs, "text"), benchmark, **options
    )
    return unpack_columns(flagged_df.where(~col("contaminated")), docs)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every span of matched words from ``text``, preserving all rows and null texts."""

    def remove_spans(texts: pa.Array, hit_words: pa.Array) -> list[list[bytes | None]]:
        words, cleaned_texts = Words.of(texts), []
        for text_idx, (text, word_spans) in enumerate(
            zip(to_byte_strings(texts), hit_words.to_pylist())
        ):
            first_word, offset = words.firsts[text_idx], words.text_offsets[text_idx]
            starts, ends = words.starts[first_word:], words.ends[first_word:]
            byte_spans = [
                (starts[span["start"]] - offset, ends[span["end"] - 1] - offset)
                for span in word_spans
            ]
            cleaned_texts.append(
                b"".join(split_around_spans(text, byte_spans))
                if texts[text_idx].is_valid
                else None
            )
        return [cleaned_texts]

    flagged_df = find_contamination(
        pack_other_columns(docs, "text"), benchmark, **options
    )
    return unpack_columns(
        add_arrow_columns(
            flagged_df, ["text", "hit_words"], "text string", remove_spans
        ),
        docs,
    )
