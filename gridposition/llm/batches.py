"""Helpers for applying NumPy and Python code to a column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_SIZE = 1 << 20


class TextBatch(NamedTuple):
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from the UTF-8 bytes of a string or binary column, treating null as empty."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def to_byte_strings(column: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each value, treating null as empty."""
    return TextBatch.of(column).to_arrow().to_pylist()


def offsets_of(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = offsets_of(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices with a total size of about ``limit``, exceeded by at most one item."""
    slice_ids = offsets_of(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def add_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Sequence],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Append the ``output_ddl`` columns by applying ``compute`` to Arrow arrays of ``input_cols``.

    Existing columns with the same names are replaced, and no shuffle is needed. Each call receives
    about ``batch_size`` bytes or array elements of the first input, so task memory scales with the
    largest row rather than the partition size.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*added_schema.names).schema
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_cols = passthrough_schema.names
    all_cols = passthrough_schema.names + added_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                _value_sizes(batch[input_cols[0]]), batch_size
            ):
                sub_batch = batch[row_slice]
                results = compute(*(sub_batch[name] for name in input_cols))
                arrays = [
                    _to_arrow_array(values, dtype)
                    for values, dtype in zip(results, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*(sub_batch[name] for name in passthrough_cols), *arrays], all_cols
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def _value_sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
