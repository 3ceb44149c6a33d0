"""Process texts in Python in bounded-size chunks, so that task memory does not depend on partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def to_utf8_bytes(text_expr: str = "text") -> Column:
    """Cast a text expression to binary, treating null as empty. Binary lets invalid UTF-8 reach Python intact."""
    return expr(f"coalesce(binary({text_expr}), X'')")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``chunk_bytes`` bytes plus their first text. Texts are never split."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    function: Callable[[list[bytes]], Sequence],
    result_type: str,
    text_expr: str = "text",
) -> Column:
    """Apply ``function`` to a text expression as an Arrow UDF, passing one chunk of UTF-8 texts at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(function(texts[row_slice].to_pylist()), arrow_type)
                for row_slice in iter_chunk_slices(texts)
            ]
        )

    return apply_in_chunks(to_utf8_bytes(text_expr))


def build_struct_lists(
    text_indices: np.ndarray, n_texts: int, **fields: np.ndarray
) -> pa.Array:
    """Group the ``fields`` arrays into one list of structs per text. Rows must be sorted by ``text_indices``."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def pack_binary_array(values: np.ndarray, row_lengths: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array in which row ``i`` holds ``row_lengths[i]`` values."""
    offsets = np.cumsum(np.append(0, row_lengths * values.itemsize), dtype=np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack_binary_array(
    binary_array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into flat values and row offsets, including the end offset of the last row."""
    _, offsets_buffer, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary_array) + 1, 4 * binary_array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
