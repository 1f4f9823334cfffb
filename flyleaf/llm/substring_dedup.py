"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over a text's words (Xia et al., "FastCDC", 2016), and a chunk ends
at the word with the minimum hash in each sliding window (Schleimer et al., "Winnowing", 2003). Chunk
boundaries depend only on local content, so a passage is chunked the same way regardless of its
position or any text inserted before it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    lag,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from flyleaf.llm import batches
from flyleaf.llm.documents import join_document_results, document_key, let
from flyleaf.operators.scaling import materialize

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

# A 16-bit gear hash depends only on the last 16 bytes, which cover at most this many preceding words.
_HASH_WINDOW = 7


def remove_repeats(docs: DataFrame, min_words: int = 50, window: int = 10) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Adds ``removed_spans`` and ``n_words_removed``. Each word is removed along with its trailing
    whitespace. No rows are dropped, and texts without repeats, including null and empty ones, are
    left unchanged.
    """

    def build_output_columns(repeats: Column) -> Column:
        spans = coalesce(repeats["spans"], array())
        n_removed = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        text = when(repeats.isNull(), col("text")).otherwise(_remove_spans(spans))
        return struct(
            text.alias("text"),
            spans.alias("removed_spans"),
            n_removed.alias("n_words_removed"),
        )

    return join_document_results(
        docs,
        materialize(find_repeated_spans(docs, min_words, window)),
        build_output_columns,
    )


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, window: int = 10
) -> DataFrame:
    """Return the key ``doc`` and the repeated ``spans`` of each document that contains repeats.

    Each span is a pair of zero-based word offsets, ``start`` and ``stop``.

    A run is a sequence of consecutive chunks covering the number of words that any passage of
    ``min_words`` is guaranteed to share with its copies: 25 with the defaults. A run is a repeat if the
    digest of all its words occurs earlier in the same text or in an earlier document. Overlapping or
    adjacent repeats are merged into one span. Every later copy of such a passage is therefore detected,
    apart from a few words at its edges, regardless of whitespace. The first occurrence is kept intact,
    as are phrases shorter than a run, even when adjacent to a repeat or to each other.

    Rows with the same id and text count as one document. Null and empty texts have no repeats. Running
    time is roughly linear in text length, and an empty input returns no rows.
    """
    min_run = min_words - _HASH_WINDOW - 2 * (window - 1)
    if window < 1 or min_run < 1:
        raise ValueError(
            f"a window of {window} words cannot find every passage of {min_words}"
        )

    runs_schema = (
        "array<struct<digest long, number int, last_stop int, next_start int>>"
    )
    run_lists_df = docs.select(
        document_key().alias("doc"),
        batches.map_texts(
            lambda: partial(_build_run_lists, window, min_run), runs_schema
        ).alias("runs"),
    )
    runs_df = run_lists_df.select("doc.*", inline("runs"))

    # Keep only the first occurrence of each digest, so partial aggregation collapses common runs before the shuffle.
    # The repeats are then the gaps in each document's remaining run numbers, up to its end sentinel.
    digest = when(col("next_start") >= 0, col("digest")).otherwise(
        xxhash64("id", "version")
    )
    occurrence = struct("id", "version", "number", "last_stop", "next_start")
    first_occurrences_df = (
        runs_df.groupBy(digest).agg(F.min(occurrence).alias("first")).select("first.*")
    )
    doc_window = Window.partitionBy("id", "version").orderBy("number")
    gap = struct(
        lag("next_start", default=0).over(doc_window).alias("start"),
        col("last_stop").alias("stop"),
    )
    n_missing = col("number") - lag("number", default=-1).over(doc_window) - 1
    gaps_df = first_occurrences_df.withColumns(
        {"gap": gap, "n_missing": n_missing}
    ).filter("n_missing > 0")
    doc_gaps_df = gaps_df.groupBy("id", "version").agg(
        sort_array(collect_list("gap")).alias("gaps")
    )
    return doc_gaps_df.select(
        struct("id", "version").alias("doc"),
        let(col("gaps"), _merge_spans).alias("spans"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + GEAR[byte]`` at every byte, in four doubling steps."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_runs(
    text: bytes, window: int, min_run: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word offsets, stop word offsets and digests of a text's runs.

    These are the shortest runs of at least ``min_run`` words that start or end at each chunk boundary.
    Together they cover every longer run. Both starts and stops are in ascending order.
    """
    normalised = b" ".join([*text.split(), b""])
    data = np.frombuffer(normalised, np.uint8)
    word_ends = np.flatnonzero(data == batches.SPACE)
    is_boundary = np.zeros(len(word_ends) + 1, bool)
    is_boundary[[0, -1]] = True
    if len(word_ends) >= window:
        min_positions = sliding_window_view(
            gear_hashes(data)[word_ends], window
        ).argmin(axis=1)
        is_boundary[min_positions + np.arange(1, len(min_positions) + 1)] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    valid_starts = bounds[bounds + min_run <= bounds[-1]]
    valid_stops = bounds[bounds >= min_run]
    starts = np.append(
        valid_starts, bounds[bounds.searchsorted(valid_stops - min_run, "right") - 1]
    )
    stops = np.append(bounds[bounds.searchsorted(valid_starts + min_run)], valid_stops)
    # No run is strictly nested in another, so start + stop works as both a deduplication key and a sort key.
    _, unique_indices = np.unique(starts + stops, return_index=True)
    starts = starts[unique_indices]
    stops = stops[unique_indices]
    offsets = np.append(0, word_ends + 1)
    byte_ranges = zip(offsets[starts].tolist(), offsets[stops].tolist())
    digests = [xxh3_64_intdigest(normalised[start:stop]) for start, stop in byte_ranges]
    return starts, stops, np.array(digests, np.uint64).view(np.int64)


def _build_run_lists(window: int, min_run: int, texts: pa.Array) -> pa.Array:
    """Build each text's list of runs, followed by an end sentinel.

    Each entry records the previous run's stop and the next run's start. Only the sentinel has a
    ``next_start`` of -1.
    """
    starts, stops, digests = zip(
        *(chunk_runs(text, window, min_run) for text in batches.as_bytes(texts))
    )
    run_numbers = batches.to_list_array(
        [np.arange(len(doc_starts) + 1, dtype=np.int32) for doc_starts in starts]
    )
    runs = batches.to_struct_array(
        digest=np.concatenate([np.append(doc_digests, 0) for doc_digests in digests]),
        number=run_numbers.values,
        last_stop=np.concatenate(
            [np.append(0, doc_stops) for doc_stops in stops], dtype=np.int32
        ),
        next_start=np.concatenate(
            [np.append(doc_starts, [0, -1])[1:] for doc_starts in starts],
            dtype=np.int32,
        ),
    )
    return pa.ListArray.from_arrays(run_numbers.offsets, runs)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1)["stop"] < span["start"])
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["stop"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        opening,
        closing,
        lambda a, b: struct(a["start"].alias("start"), b["stop"].alias("stop")),
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the words in ``spans`` removed."""

    def concat_remaining_words(words: Column) -> Column:
        starts = concat(array(lit(-1)), spans["stop"])
        stops = concat(spans["start"], array(size(words) - 1))
        remaining = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 2, stop - start)
        )
        return substr(concat_ws("", flatten(remaining)), lit(2))

    # Prepend a placeholder as word -1 to preserve any leading whitespace.
    return let(
        regexp_extract_all(concat(lit("."), "text"), lit(r"\A\.\s*|\S+\s*"), 0),
        concat_remaining_words,
    )
