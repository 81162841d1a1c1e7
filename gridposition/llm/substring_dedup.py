"""Exact substring deduplication: remove passages that appear in an earlier document.

Follows the rule in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
The suffix array of a whole corpus does not fit on one machine, so it is built in buckets:

1. Texts are split into excerpts so that identical windows map to the same bucket (``excerpts``).
2. Each batch is deduplicated map-side, so it shuffles a frequent passage only once. To avoid skew,
   the windows of a hot anchor are partitioned by a hash of the full window instead.
3. Each bucket sorts its suffixes (``suffix_sort``), which makes identical windows adjacent, and
   emits cuts (byte ranges to remove) for those that also occur under a lower id.
4. The cuts are joined back to their documents.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    dense_rank,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridposition.llm.batches import (
    TextBatch,
    add_arrow_columns,
    to_byte_strings,
    expand_ranges,
)
from gridposition.llm.dictionaries import (
    sample_documents,
    train_dictionary,
    sample_training_documents,
)
from gridposition.llm.excerpts import (
    ANCHOR_BYTES,
    BlockCodec,
    Excerpts,
    compute_window_anchors,
)
from gridposition.llm.id_ranges import order_key, get_shuffle_partitions
from gridposition.llm.spans import SPANS_TYPE, merge_spans, split_around_spans
from gridposition.llm.suffix_sort import Suffixes
from gridposition.storage.scratch import checkpoint_to_parquet

WINDOW_BYTES = 50
# Sorting a bucket takes about 80 bytes of memory per window.
WINDOWS_PER_BUCKET = 1_250_000
# With more buckets than this, a batch's blocks would be too small to compress, so excerpts reach
# their bucket in two or more shuffles.
FAN_OUT = 16_384

_BATCH_BYTES = 6 << 20
_ROWS_PER_SLICE = 256
_BUCKETS_PER_TASK = 4
_SAMPLE_ONE_IN = 100
_MIN_HOT_ANCHOR_WINDOWS = 10_000
# Caps the broadcast at 8 MB. Omitting a hot anchor only makes its bucket larger.
_MAX_HOT_ANCHORS = 1 << 20

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"group": "int64", "places": "binary", "text": "binary"}
)
_CUTS_ARROW_SCHEMA = pa.schema(
    {"rank": "int64", "variant": "int32", "start": "int32", "end": "int32"}
)
_BLOCKS = from_arrow_schema(_BLOCKS_ARROW_SCHEMA)
_CUTS = from_arrow_schema(_CUTS_ARROW_SCHEMA)

Batches = Iterator[pa.RecordBatch]
# (group id, compressed location metadata, compressed text)
Block = tuple[int, bytes, bytes | None]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_windows: int = WINDOWS_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every run of ``window`` UTF-8 bytes that also occurs under a smaller ``doc_id``.

    Windows never cross documents, may overlap, and are matched against the original input. Repeats
    within one document are kept. The result has one row per input row: ``doc_id``, ``n_bytes``, the
    maximal ``removed`` byte ranges, the ``kept`` bytes, and those bytes decoded as ``text``, with
    U+FFFD where a cut split a character. Other input columns are ignored.

    Null text is treated as empty. Null ids sort first, and rows with the same id are not
    deduplicated against each other. ``bucket_windows`` and ``fan_out`` affect only performance.
    """
    if window < ANCHOR_BYTES or fan_out < 2:
        raise ValueError(f"need window >= {ANCHOR_BYTES} and fan_out >= 2")
    docs = docs.select("doc_id", "text")
    layout = _Layout.of(docs, window, bucket_windows, fan_out)
    # Both consumers of this DataFrame reuse the same shuffle output.
    compressed = _compress_documents(docs)

    blocks = compressed.select("rank", "variant", "doc_id", "packed").mapInArrow(
        layout.deal, _BLOCKS
    )
    for level in range(1, layout.levels):
        salt = pmod(crc32("places"), lit(layout.tasks // layout.groups(level) + 1))
        shuffled = blocks.repartition(layout.tasks, "group", salt).sortWithinPartitions(
            "group"
        )
        blocks = shuffled.mapInArrow(
            lambda batches, bound_level=level: layout.relay(batches, bound_level),
            _BLOCKS,
        )
    partition_id = pmod("group", lit(layout.tasks)).cast("int")
    buckets = blocks.repartitionById(layout.tasks, partition_id).sortWithinPartitions(
        "group"
    )
    cuts = buckets.mapInArrow(layout.search, _CUTS)

    # A document's cuts are spread over all tasks, so map-side aggregation would not help.
    cut = struct("variant", "start", "end")
    cuts_by_doc = (
        cuts.repartition("rank").groupBy("rank").agg(collect_list(cut).alias("cuts"))
    )
    return _apply_cuts(compressed.join(cuts_by_doc.hint("merge"), "rank", "left"))


def _compress_documents(docs: DataFrame) -> DataFrame:
    """Compress texts, adding a ``rank`` sort key and a ``variant`` per distinct text of an id."""

    def compress_texts(texts: pa.Array) -> list[list[bytes]]:
        return [list(map(zstandard.ZstdCompressor().compress, to_byte_strings(texts)))]

    compressed = add_arrow_columns(docs, ["text"], "packed binary", compress_texts)
    ranked = compressed.select("doc_id", order_key("doc_id").alias("rank"), "packed")
    variant = dense_rank().over(Window.partitionBy("rank").orderBy("packed")) - 1
    return ranked.withColumn("variant", variant)


def _apply_cuts(df: DataFrame) -> DataFrame:
    def apply_to_batch(
        compressed: pa.Array, variants: pa.Array, cuts: pa.ListArray
    ) -> tuple[list, list, list]:
        decompress = zstandard.ZstdDecompressor().decompress
        all_cuts = np.stack(
            [field.to_numpy() for field in cuts.values.flatten()], axis=1
        )
        offsets = cuts.offsets.tolist()
        sizes, removed_spans, kept_bytes = [], [], []
        for i, variant in enumerate(variants.tolist()):
            text = decompress(compressed[i].as_py())
            doc_cuts = all_cuts[offsets[i] : offsets[i + 1]]
            sizes.append(len(text))
            removed_spans.append(
                merge_spans(doc_cuts[doc_cuts[:, 0] == variant, 1:].tolist())
            )
            kept_bytes.append(b"".join(split_around_spans(text, removed_spans[-1])))
        return sizes, removed_spans, kept_bytes

    output_schema = f"n_bytes long, removed {SPANS_TYPE}, kept binary"
    deduplicated = add_arrow_columns(
        df, ["packed", "variant", "cuts"], output_schema, apply_to_batch
    )
    text = make_valid_utf8(col("kept").cast("string")).alias("text")
    return deduplicated.select("doc_id", "n_bytes", "removed", "kept", text)


def _find_hot_anchors(sample: DataFrame, window: int, min_windows: float) -> np.ndarray:
    """Estimate which anchors have at least ``min_windows`` windows. Affects only performance."""

    def count_anchors(batches: Batches) -> Batches:
        for batch in batches:
            data = TextBatch.of(batch["text"]).data
            for start in range(0, len(data), _BATCH_BYTES):
                anchors = compute_window_anchors(
                    data[start : start + _BATCH_BYTES], window
                )
                values, counts = np.unique(anchors, return_counts=True)
                yield pa.record_batch(
                    {"anchor": values.astype(np.int64), "windows": counts}
                )

    hot_anchors = (
        sample.mapInArrow(count_anchors, "anchor long, windows long")
        .groupBy("anchor")
        .agg(F.sum("windows").alias("windows"))
        .where(
            col("windows") * _SAMPLE_ONE_IN >= max(min_windows, _MIN_HOT_ANCHOR_WINDOWS)
        )
        .orderBy(desc("windows"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


@dataclass(frozen=True)
class _Layout:
    """The partitioning of windows into ``fan ** levels`` buckets, and the steps of the shuffle."""

    window: int
    fan: int
    levels: int
    tasks: int
    crowded: Broadcast
    dictionary: bytes

    @classmethod
    def of(
        cls, docs: DataFrame, window: int, bucket_windows: int, fan_out: int
    ) -> "_Layout":
        spark = docs.sparkSession
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_buckets = max(
            math.ceil(total_bytes / bucket_windows), get_shuffle_partitions(spark)
        )
        num_levels = max(math.ceil(math.log(num_buckets, fan_out)), 1)
        num_tasks = max(num_buckets // _BUCKETS_PER_TASK, get_shuffle_partitions(spark))
        sample = checkpoint_to_parquet(
            sample_documents(docs, _SAMPLE_ONE_IN), "text-sample"
        )
        hot_anchors = _find_hot_anchors(sample, window, total_bytes / num_buckets / 2)
        broadcast_anchors = spark.sparkContext.broadcast(hot_anchors)
        level_fan_out = math.ceil(num_buckets ** (1 / num_levels))
        dictionary = train_dictionary(sample_training_documents(sample), "text")
        return cls(
            window, level_fan_out, num_levels, num_tasks, broadcast_anchors, dictionary
        )

    def groups(self, level: int) -> int:
        """Return the number of bucket groups at shuffle level ``level``."""
        return self.fan**level

    def deal(self, doc_batches: Batches) -> Batches:
        """Partition documents into blocks for the first shuffle."""
        codec = BlockCodec(self.dictionary)
        for texts, ranks, variants in _decompress_documents(doc_batches):
            for excerpts in Excerpts.cut(
                texts, ranks, variants, self.window, 2 * _BATCH_BYTES
            ):
                yield from _blocks_to_batches(self._first_blocks(excerpts, codec))

    def _first_blocks(self, excerpts: Excerpts, codec: BlockCodec) -> Iterator[Block]:
        suffixes = Suffixes(excerpts.data)
        originals, duplicates = _split_duplicates(excerpts, suffixes)
        is_hot = np.isin(originals.buckets, self.crowded.value)
        hot_windows, hot_duplicates = _split_duplicates(
            originals.where(is_hot).windows(self.window), suffixes
        )
        window_hashes = suffixes.hash(hot_windows.starts, hot_windows.lengths).astype(
            np.int64
        )
        del suffixes
        for subset in (
            originals.where(~is_hot),
            hot_windows._replace(buckets=window_hashes),
        ):
            buckets = subset.buckets % self.groups(self.levels)
            yield from codec.pack(subset._replace(buckets=buckets), self.groups(1))
        yield from self._settled(duplicates, hot_duplicates)

    def relay(self, blocks: Batches, level: int) -> Batches:
        """Repartition the blocks of shuffle level ``level`` into the next level's finer groups."""
        codec = BlockCodec(self.dictionary)
        for group, rows in _group_blocks(blocks):
            for chunk in _batch_by_bytes(rows, _BATCH_BYTES // 2):
                yield from _blocks_to_batches(
                    (group, *row) for row in chunk if row[1] is None
                )
                if text_blocks := [row for row in chunk if row[1] is not None]:
                    excerpts = codec.unpack(group, self.groups(level), text_blocks)
                    originals, duplicates = _split_duplicates(
                        excerpts, Suffixes(excerpts.data)
                    )
                    yield from _blocks_to_batches(
                        codec.pack(originals, self.groups(level + 1))
                    )
                    yield from _blocks_to_batches(self._settled(duplicates))

    def search(self, blocks: Batches) -> Batches:
        """Yield each bucket's cuts: duplicate excerpts, then duplicate windows in the rest."""
        codec = BlockCodec(self.dictionary)
        for group, rows in _group_blocks(blocks):
            rows = list(rows)
            yield from (
                _deserialize_cuts(metadata) for metadata, text in rows if text is None
            )
            if text_blocks := [row for row in rows if row[1] is not None]:
                excerpts = codec.unpack(group, self.groups(self.levels), text_blocks)
                suffixes = Suffixes(excerpts.data)
                originals, duplicates = _split_duplicates(excerpts, suffixes)
                yield _merge_cut_ranges(duplicates)
                yield _merge_cut_ranges(self._seen_windows(originals, suffixes))
                del suffixes

    def _seen_windows(self, excerpts: Excerpts, suffixes: Suffixes) -> Excerpts:
        """Return the duplicate windows within the excerpts.

        Like ``_split_duplicates`` on all ``windows``, but without materializing every column.
        """
        window_counts = excerpts.lengths - self.window + 1
        starts = expand_ranges(excerpts.starts, window_counts)
        depths = np.broadcast_to(self.window, len(starts))
        starts = starts[
            suffixes.seen_earlier(
                starts, depths, np.repeat(excerpts.ranks, window_counts)
            )
        ]
        parents = excerpts.where(np.searchsorted(excerpts.starts, starts, "right") - 1)
        positions = parents.positions + starts - parents.starts
        return parents._replace(
            starts=starts, lengths=depths[: len(starts)], positions=positions
        )

    def _settled(self, *seen: Excerpts) -> Iterator[Block]:
        """Encode known cuts as blocks with null text, which pass through the remaining shuffles."""
        for cuts in filter(len, map(_merge_cut_ranges, seen)):
            group = cuts["rank"][0].as_py() % self.fan
            yield group, zstandard.compress(cuts.serialize()), None


def _decompress_documents(
    doc_batches: Batches,
) -> Iterator[tuple[TextBatch, np.ndarray, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (
        (decompress(compressed), rank, variant)
        for batch in doc_batches
        for compressed, rank, variant in _iter_rows(batch, "packed", "rank", "variant")
    )
    for chunk in _batch_by_bytes(rows, _BATCH_BYTES):
        texts, ranks, variants = zip(*chunk, strict=True)
        yield TextBatch.of(pa.array(texts, pa.large_binary())), np.array(
            ranks
        ), np.array(variants)


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    for start in range(0, len(batch), _ROWS_PER_SLICE):
        batch_slice = batch[start : start + _ROWS_PER_SLICE]
        yield from zip(
            *(batch_slice[name].to_pylist() for name in columns), strict=True
        )


def _batch_by_bytes(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Group rows into lists, flushing each once its binary fields reach ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(len(field) for field in row if isinstance(field, bytes))
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _group_blocks(
    blocks: Batches,
) -> Iterator[tuple[int, Iterator[tuple[bytes, bytes | None]]]]:
    rows = (
        row for batch in blocks for row in _iter_rows(batch, "group", "places", "text")
    )
    for group, group_rows in groupby(rows, itemgetter(0)):
        yield group, map(itemgetter(1, 2), group_rows)


def _blocks_to_batches(blocks: Iterable[Block]) -> Batches:
    if columns := list(zip(*blocks, strict=True)):
        yield pa.record_batch(columns, schema=_BLOCKS_ARROW_SCHEMA)


def _split_duplicates(
    excerpts: Excerpts, suffixes: Suffixes
) -> tuple[Excerpts, Excerpts]:
    """Split excerpts into originals and duplicates of an excerpt with a lower id."""
    is_duplicate = suffixes.seen_earlier(
        excerpts.starts, excerpts.lengths, excerpts.ranks
    )
    return excerpts.where(~is_duplicate), excerpts.where(is_duplicate)


def _merge_cut_ranges(seen: Excerpts) -> pa.RecordBatch:
    """Return the excerpts' byte ranges, merging consecutive ranges that overlap or touch."""
    ends = seen.positions + seen.lengths
    is_run_start = np.ones(len(ends), bool)
    is_run_start[1:] = (
        (np.diff(seen.ranks) != 0)
        | (np.diff(seen.variants) != 0)
        | (np.diff(seen.positions) < 0)
        | (seen.positions[1:] > ends[:-1])
    )
    run_heads = seen.where(is_run_start)
    run_ends = np.maximum.reduceat(ends, np.flatnonzero(is_run_start))
    columns = [run_heads.ranks, run_heads.variants, run_heads.positions, run_ends]
    return pa.record_batch(columns, schema=_CUTS_ARROW_SCHEMA)


def _deserialize_cuts(compressed: bytes) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(
        zstandard.decompress(compressed), _CUTS_ARROW_SCHEMA
    )
