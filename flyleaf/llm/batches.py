"""Utilities for applying Python kernels to text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from flyleaf.llm.documents import text_or_empty

Kernel = Callable[[pa.Array], pa.Array]

SPACE = ord(" ")

_TEXTS_PER_BATCH = 256

# Excludes bytes that can start a Unicode whitespace character in UTF-8 or a special token tag.
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield values[start:stop]
        start = stop


def map_values(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply a kernel to a non-null string or binary column, initialising the kernel once per task."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            yield from map(kernel, slice_by_bytes(batch, batch_bytes))
        # The Python worker outlives the task, so release its memory for other stages.
        kernel = batch = None
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(values)


def map_texts(
    kernel_factory: Callable[[], Kernel], return_type: str, batch_bytes: int = 1 << 20
) -> Column:
    """Apply a kernel to each document's full text. Invalid UTF-8 is first replaced with U+FFFD."""
    return map_values(
        make_valid_utf8(text_or_empty()), kernel_factory, return_type, batch_bytes
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """Build a list array with one list per input array. ``rows`` must not be empty."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Return a zero-copy string or binary array of ``data`` split at the given element offsets."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


class DictionaryEncodedWords(NamedTuple):
    """Texts as dictionary-encoded word sequences: text ``i`` is ``distinct[index[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def sum(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        prefix_sums = np.zeros(len(self.index) + 1, np.int64)
        np.cumsum(word_values[self.index], out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])

    def concatenate(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words, given one list per distinct word."""
        lists = word_lists.take(self.index)
        return pa.ListArray.from_arrays(lists.offsets.take(self.bounds), lists.values)

    def packed_ids(self, word_token_ids: pa.ListArray) -> pa.Array:
        """Like ``concatenate``, but pack 32-bit IDs into bytes. Works in chunks to limit peak memory."""
        chunks = []
        for start in range(0, len(self.bounds) - 1, _TEXTS_PER_BATCH):
            offsets = self.bounds[start : start + _TEXTS_PER_BATCH + 1]
            ids = DictionaryEncodedWords(
                self.distinct,
                self.index[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            ).concatenate(word_token_ids)
            chunks.append(
                split_buffer(ids.values.to_numpy(), ids.offsets.to_numpy(), pa.binary())
            )
        return pa.concat_arrays(chunks)


def split_words(
    texts: pa.Array,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    data_type: pa.DataType = pa.string(),
) -> DictionaryEncodedWords:
    """Split texts before each byte flagged by ``find_boundaries`` and dictionary-encode the words. No bytes are dropped."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.append(find_boundaries(data), True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = split_buffer(data, word_offsets, data_type).dictionary_encode()
    return DictionaryEncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )


def word_openings(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which the byte-level split pattern is guaranteed to start a match.

    These are spaces directly before a word, and full stops or commas after an ASCII letter.
    """
    is_boundary = data == SPACE
    is_boundary[:-1] &= _IS_WORD_START_BYTE[data[1:]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = _IS_ASCII_LETTER[data[before_punctuation]]
    return is_boundary
