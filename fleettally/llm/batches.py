"""Arrow and NumPy helpers for executor-side code that processes rows in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value in a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per pair of adjacent ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into byte strings, which Spark treats as opaque."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings into values and offsets; the inverse of ``pack_binary``."""
    packed = packed.cast(pa.binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.empty(0, dtype), lengths_to_offsets([])
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[packed.offset :][
        : len(packed) + 1
    ]
    values = np.frombuffer(
        data[byte_offsets[0] : byte_offsets[-1]] if data else b"", dtype
    )
    return values, (byte_offsets - byte_offsets[0]).astype(np.int64) // values.itemsize


def bounded_slices(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``max_size``. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts of at most ``max_bytes``. A longer text gets its own slice."""
    return bounded_slices(pc.binary_length(texts), max_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices. It must return one value per text."""

    @F.arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return map_slices(text)
