"""Compressed on-disk storage for token ids, with random access by document.

Short documents compress poorly on their own, so all share one trained zstandard dictionary::

    dictionary.zstd    the dictionary
    shard-000000.bin   MAGIC, the dictionary's SHA-256, then one zstandard frame per document
    index/             Parquet: doc_id, shard, offset, size, tokens_before (in the shard), n_tokens
    manifest.json      id width, dictionary hash and tokens per shard; written last

Shards and their frames are sorted by ``doc_id``. A frame holds little-endian unsigned token ids.
"""

import hashlib
import json
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridposition.llm.batches import add_arrow_columns, slice_by_size, offsets_of
from gridposition.llm.chunk_cache import (
    TOKENIZER_BATCH_BYTES,
    ChunkCache,
    WorkerLocal,
    is_plain_word,
)
from gridposition.llm.dictionaries import train_dictionary, sample_training_documents
from gridposition.llm.id_ranges import (
    order_key,
    range_index,
    compute_range_bounds,
    get_shuffle_partitions,
)
from gridposition.storage import task_files
from gridposition.storage.folders import Folder

MAGIC = b"TOKZSTD1"

_DICTIONARY = "dictionary.zstd"
_INDEX = "index"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, size long, tokens_before long, n_tokens long"
)
_READ_BYTES = 2 << 20


class DocumentTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer that appends ``end_id`` to every document.

    Special token strings are encoded as ordinary text, so a document cannot inject a special token.
    """

    def __init__(self, spark: SparkSession, definition: bytes, end_id: int) -> None:
        broadcast_definition = spark.sparkContext.broadcast(definition)
        self._encoder = WorkerLocal(
            spark, lambda: _load_encoder(broadcast_definition.value)
        )
        self._end_id = end_id
        max_token_id = max(
            end_id, *Tokenizer.from_buffer(definition).get_vocab().values()
        )
        self.id_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def serialise(self, texts: pa.Array) -> list[bytes]:
        """Encode each text's token ids and the end id as ``id_type``. Null is treated as empty."""
        id_lists = self._encoder.get()(texts)
        ids = id_lists.values.to_numpy().astype(self.id_type)
        terminator = np.array(self._end_id, self.id_type).tobytes()
        return [
            ids[start:end].tobytes() + terminator
            for start, end in pairwise(id_lists.offsets.tolist())
        ]


def _load_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize
    alphabet = _build_byte_alphabet()

    def encode(text: str) -> list[int]:
        # Avoid the batch API: it starts a thread per machine core, ignoring the task's CPU limit.
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_chunk(chunk: str) -> list[int]:
        """Encode a chunk. Plain words skip pre-tokenization, the main cost of ``encode``."""
        if not is_plain_word(chunk):
            return encode(chunk)
        return [
            token.id
            for token in tokenize_word(
                charmap_decode(chunk.encode(), None, alphabet)[0]
            )
        ]

    if _supports_chunking(json.loads(definition)):
        return ChunkCache(encode_chunk).encode_texts
    return lambda texts: pa.array(
        map(encode, texts.fill_null("").tolist()), pa.list_(pa.int32())
    )


def _build_byte_alphabet() -> str:
    """Build the byte-to-character table: printable bytes map to themselves, others to substitutes."""
    alphabet = sorted(ByteLevel.alphabet())
    substitutes = (character for character in alphabet if ord(character) > 0xFF)
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _supports_chunking(definition: dict) -> bool:
    """Check that the tokenizer splits only on the ByteLevel regex, for which chunking is safe."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


@dataclass(frozen=True)
class Manifest:
    id_type: str
    dictionary_sha256: str
    shard_tokens: list[int]


def write_token_store(
    docs: DataFrame, tokenizer: DocumentTokenizer, path: str, shards: int | None = None
) -> "TokenStore":
    """Tokenize every ``text`` and write a new store at ``path``, which must not exist.

    Documents are compressed map-side, so the single shuffle moves only frames. Writes up to
    ``shards`` files, by default one per shuffle partition. A null or empty text is stored as just
    the end id. Null ids sort first, and rows with duplicate ids are all stored, ordered by frame
    bytes. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.has(""):
        raise FileExistsError(f"{path} already exists")
    root = folder.qualified()
    docs = docs.select(col("doc_id").cast("long"), "text")
    dictionary = _train_token_dictionary(docs, tokenizer)
    digest = hashlib.sha256(dictionary)
    header = MAGIC + digest.digest()
    folder.create_bytes(_DICTIONARY, dictionary)

    shard_bounds = compute_range_bounds(
        docs, order_key("doc_id"), shards or get_shuffle_partitions(spark)
    )
    shard = range_index(order_key("doc_id"), shard_bounds).alias("shard")
    (
        _tokenize_and_compress(docs, tokenizer, dictionary)
        .select("doc_id", shard, "n_tokens", "frame")
        .repartitionById(max(len(shard_bounds), 1), "shard")
        .sortWithinPartitions("doc_id", "frame")
        .mapInArrow(lambda batches: _write_shard(batches, root, header), _INDEX_SCHEMA)
        .write.parquet(f"{root}/{_INDEX}")
    )

    tokens_by_shard = dict(
        _read_index(spark, root).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    shard_tokens = [tokens_by_shard[shard_id] for shard_id in range(len(shard_bounds))]
    manifest = Manifest(tokenizer.id_type, digest.hexdigest(), shard_tokens)
    folder.create_text(_MANIFEST, json.dumps(asdict(manifest)))
    return TokenStore(spark, path)


def _train_token_dictionary(docs: DataFrame, tokenizer: DocumentTokenizer) -> bytes:
    sample = sample_training_documents(docs)
    tokenized = add_arrow_columns(
        sample, ["text"], "ids binary", lambda texts: [tokenizer.serialise(texts)]
    )
    return train_dictionary(tokenized, "ids")


def _tokenize_and_compress(
    docs: DataFrame, tokenizer: DocumentTokenizer, dictionary: bytes
) -> DataFrame:
    bytes_per_id = np.dtype(tokenizer.id_type).itemsize

    def build_frames(texts: pa.Array) -> tuple[list[int], list[bytes]]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        encoded = tokenizer.serialise(texts)
        return [len(ids) // bytes_per_id for ids in encoded], [
            compressor.compress(ids) for ids in encoded
        ]

    return add_arrow_columns(
        docs,
        ["text"],
        "n_tokens long, frame binary",
        build_frames,
        TOKENIZER_BATCH_BYTES,
    )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _write_shard(
    batches: Iterator[pa.RecordBatch], root: str, header: bytes
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's frames into its shard file and yield their index rows.

    The file gets its final name only once complete, and a retried task writes the same bytes.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with task_files.writing(_shard_path(root, first_batch["shard"][0].as_py())) as file:
        file.write(header)
        bytes_written, tokens_written = len(header), 0
        for batch in chain([first_batch], batches):
            frames = batch["frame"].to_pylist()
            file.writelines(frames)
            byte_offsets = bytes_written + offsets_of([len(frame) for frame in frames])
            token_offsets = tokens_written + offsets_of(batch["n_tokens"].to_numpy())
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                    "tokens_before": token_offsets[:-1],
                    "n_tokens": batch["n_tokens"],
                }
            )


def _read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/{_INDEX}")


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        if not folder.has(_MANIFEST):
            raise FileNotFoundError(
                f"{path} is not a token store, or was never finished"
            )
        self._root = folder.qualified()
        self._dictionary = folder.read_bytes(_DICTIONARY)
        self.manifest = Manifest(**json.loads(folder.read_text(_MANIFEST)))
        self.index = _read_index(spark, self._root)
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(
                f"the dictionary of {path} is not the one it was written with"
            )

    def read(self, doc_ids: DataFrame | None = None, packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``token_ids`` for all documents, or those in ``doc_ids``.

        ``start`` is the total token count of all earlier documents. Only the requested frames are
        fetched. ``packed`` returns the ids as little-endian uint32 bytes instead of an array.
        """
        index_df = (
            self.index
            if doc_ids is None
            else self.index.join(doc_ids, "doc_id", "left_semi")
        )
        reader = _ShardReader(self._root, self.manifest, self._dictionary, packed)
        ids_type = "binary" if packed else "array<int>"
        return (
            index_df.repartitionById(max(len(self.manifest.shard_tokens), 1), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(reader.read, f"doc_id long, start long, token_ids {ids_type}")
        )


@dataclass(frozen=True)
class _ShardReader:
    root: str
    manifest: Manifest
    dictionary: bytes
    packed: bool

    def read(self, index_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        shard_starts = offsets_of(self.manifest.shard_tokens)
        for batch in index_batches:
            for row_slice in slice_by_size(batch["size"].to_numpy(), _READ_BYTES):
                rows = batch[row_slice]
                id_arrays = [
                    np.frombuffer(decompressor.decompress(frame), self.manifest.id_type)
                    for frame in self._frames(rows)
                ]
                ids = self._column_of(id_arrays)
                start = (
                    shard_starts[rows["shard"].to_numpy()]
                    + rows["tokens_before"].to_numpy()
                )
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "start": start, "token_ids": ids}
                )

    def _column_of(self, id_arrays: list[np.ndarray]) -> pa.Array:
        if self.packed:
            return pa.array(
                [ids.astype("<u4").tobytes() for ids in id_arrays], pa.binary()
            )
        return pa.array(
            [ids.astype(np.int32) for ids in id_arrays], pa.list_(pa.int32())
        )

    def _frames(self, rows: pa.RecordBatch) -> Iterator[bytes]:
        header = MAGIC + bytes.fromhex(self.manifest.dictionary_sha256)
        locations = zip(
            *(rows[name].to_pylist() for name in ("shard", "offset", "size")),
            strict=True,
        )
        for shard, shard_locations in groupby(locations, itemgetter(0)):
            path = _shard_path(self.root, shard)
            ranges = [
                (0, len(header)),
                *((offset, size) for _, offset, size in shard_locations),
            ]
            buffers = task_files.read_ranges(path, ranges)
            if next(buffers) != header:
                raise ValueError(f"{path} was not written with this store's dictionary")
            yield from buffers
