"""Vectorized tokenization and term counting inside tasks, without creating an object or row per token."""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

SLICE_BYTES = 1 << 20
SHARD_BYTES = 16 << 20

_TERM_BYTES = (string.ascii_lowercase + string.digits).encode()
_IS_TERM_BYTE = bytes(byte in _TERM_BYTES for byte in range(256))

# The only non-ASCII characters whose lowercase form contains an ASCII letter.
_LOWERED_TO_ASCII = ("\N{KELVIN SIGN}", "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded token sequences: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``; an oversized text gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        end_offsets,
                        (end_offsets[start - 1] if start else 0) + max_bytes,
                        "right",
                    )
                ),
            )
            yield batch[start:stop]
            start = stop


def tokenize_texts(
    texts: pa.Array, min_length: int, lower: bool = False
) -> TokenizedTexts:
    """Tokenize UTF-8 bytes like ``terms``, lowercasing like ``lower_case`` if ``lower``. Nulls yield no tokens."""
    text_bytes = [text or b"" for text in texts.to_pylist()]
    if lower:
        text_bytes = [_lower(value) for value in text_bytes]
    data = b" ".join([b"", *text_bytes, b""])
    is_term = np.frombuffer(data.translate(_IS_TERM_BYTE), bool)
    edges = np.flatnonzero(is_term[1:] != is_term[:-1]) + 1
    if min_length > 1:
        edges = (
            edges.reshape(-1, 2)
            .compress(edges[1::2] - edges[::2] >= min_length, axis=0)
            .ravel()
        )

    # Segments alternate between tokens and the gaps that separate them, so tokens are at even indices.
    offsets = np.append(edges, len(data))
    segments = pa.Array.from_buffers(
        pa.large_binary(), len(edges), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    encoded = segments.take(np.arange(0, len(edges), 2)).dictionary_encode()
    bounds = np.searchsorted(
        edges[::2], np.cumsum([0, *(len(value) + 1 for value in text_bytes)])
    )
    return TokenizedTexts(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), bounds
    )


def _lower(text: bytes) -> bytes:
    if not text.isascii():
        for character in _LOWERED_TO_ASCII:
            text = text.replace(character.encode(), character.lower().encode())
    return text.lower()


def iter_shards(
    batches: Iterable[pa.RecordBatch], min_length: int, lower: bool
) -> Iterator[tuple[pa.Table, TokenizedTexts]]:
    """Group rows into shards of about ``SHARD_BYTES`` and yield each one's non-text columns and tokenized ``text``."""
    rows, parts, n_bytes = [], [], 0
    for batch_slice in slice_batches(batches):
        # Copy the rows, since a view would keep the texts of the whole batch in memory.
        rows.append(batch_slice.drop_columns("text").take(np.arange(len(batch_slice))))
        parts.append(tokenize_texts(batch_slice["text"], min_length, lower))
        n_bytes += batch_slice.nbytes
        if n_bytes >= SHARD_BYTES:
            yield pa.Table.from_batches(rows), _concat_tokenized(parts)
            rows, parts, n_bytes = [], [], 0
    if rows:
        yield pa.Table.from_batches(rows), _concat_tokenized(parts)


def _concat_tokenized(parts: list[TokenizedTexts]) -> TokenizedTexts:
    merged = pa.concat_arrays([part.vocabulary for part in parts]).dictionary_encode()
    code_maps = np.split(
        merged.indices.to_numpy(), np.cumsum([len(part.vocabulary) for part in parts])
    )
    codes = np.concatenate(
        [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
    )
    return TokenizedTexts(
        merged.dictionary,
        codes,
        np.cumsum(np.concatenate([[0], *(np.diff(part.bounds) for part in parts)])),
    )


def count_shard_terms(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Count each ``term`` per shard, with one count for each boolean column over the rows where it is true."""
    for flags, tokens in iter_shards(batches, min_length, lower=False):
        counts = {"term": tokens.vocabulary}
        for name in flags.column_names:
            token_mask = np.repeat(
                flags[name].fill_null(False).to_numpy(), np.diff(tokens.bounds)
            )
            counts[name] = np.bincount(
                tokens.codes[token_mask], minlength=len(tokens.vocabulary)
            )
        yield pa.record_batch(counts)


def encode_shards(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode raw texts into one row per shard: ``rows`` (with ``n_tokens``), ``codes``, ``vocabulary``."""
    for rows, tokens in iter_shards(batches, min_length, lower=True):
        rows = (
            rows.append_column("n_tokens", pa.array(np.diff(tokens.bounds)))
            .to_struct_array()
            .combine_chunks()
        )
        codes = tokens.codes.astype(
            np.min_scalar_type(len(tokens.vocabulary))
        ).tobytes()
        list_arrays = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (rows, tokens.vocabulary)
        ]
        yield pa.record_batch(
            {
                "rows": list_arrays[0],
                "codes": pa.array([codes]),
                "vocabulary": list_arrays[1],
            }
        )


def sum_shard(shard: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Return the shard's rows with each value column of ``vocabulary`` summed over the row's tokens.

    ``vocabulary`` has the schema ``(owner, code, *values)``.
    """
    rows = pa.Table.from_struct_array(shard["rows"][0].values)
    vocabulary = vocabulary.sort_by("code")
    codes = np.frombuffer(
        shard["codes"][0].as_py(), np.min_scalar_type(len(vocabulary))
    )
    token_row_indices = np.repeat(np.arange(len(rows)), rows["n_tokens"].to_numpy())
    for name in vocabulary.column_names[2:]:
        sums = np.bincount(
            token_row_indices, vocabulary[name].to_numpy()[codes], len(rows)
        )
        rows = rows.append_column(name, pa.array(sums, pa.float64()))
    return rows


# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
