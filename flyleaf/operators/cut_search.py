"""Executor-side boundary search, which processes one shard of books at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BOOKS_PER_SHARD = 128

SHARD_SCHEMA = "paths array<string>, codes array<binary>, vocabulary array<string>"
RESULT_SCHEMA = (
    "cuts array<struct<path string, n_tokens bigint, body_from bigint, body_to bigint, loglik double>>, "
    "counts array<struct<term string, cnt_0 bigint, cnt_1 bigint, cnt_2 bigint>>"
)


def find_best_boundaries(log_probs: np.ndarray) -> tuple[int, int]:
    """Return the maximum-likelihood start and end of the body, given per-class token log-probabilities.

    Up to a constant, boundaries ``i <= j`` score ``H(i) + B(j)``, where ``H`` is the prefix sum of the
    header-to-body log-likelihood ratio and ``B`` is that of the body-to-footer ratio. Sums use
    fixed-point arithmetic, and scores within its rounding error are treated as ties. Ties are broken
    by the earliest start, then the latest end.
    """
    n_tokens = log_probs.shape[1]
    scale = min(2.0**44, 2.0**60 / (1 - log_probs.min(initial=0) * n_tokens))
    prefix_sums = np.zeros((3, n_tokens + 1), np.int64)
    np.cumsum(
        np.rint(log_probs * scale).astype(np.int64), axis=1, out=prefix_sums[:, 1:]
    )
    start_gain = prefix_sums[0] - prefix_sums[1]
    end_gain = prefix_sums[1] - prefix_sums[2]
    best_end_gain = np.maximum.accumulate(end_gain[::-1])[::-1]
    scores = start_gain + best_end_gain
    tolerance = 2 * n_tokens
    start = np.flatnonzero(scores >= scores.max() - tolerance)[0]
    end = np.flatnonzero(end_gain >= best_end_gain[start] - tolerance)[-1]
    return int(start), int(end)


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    """Build a single-row record batch with each array as a list column."""
    return pa.record_batch(
        {name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in columns.items()}
    )


def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group ``(path, tokens)`` rows into shards, dictionary-encoding tokens against a per-shard vocabulary."""
    for batch in batches:
        for offset in range(0, batch.num_rows, BOOKS_PER_SHARD):
            books = batch.slice(offset, BOOKS_PER_SHARD)
            encoded = books["tokens"].flatten().dictionary_encode()
            end_offsets = np.cumsum(books["tokens"].value_lengths().to_numpy())
            codes = [
                book_codes.tobytes()
                for book_codes in np.split(encoded.indices.to_numpy(), end_offsets[:-1])
            ]
            yield _to_single_row_batch(
                paths=books["path"],
                codes=pa.array(codes),
                vocabulary=encoded.dictionary,
            )


def cut_shard(shard: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Segment a shard's books using ``(code, term, loglik_*)`` vocabulary rows, and count terms per section."""
    vocabulary = vocabulary.sort_by("code")
    log_probs = np.array(
        [vocabulary[f"loglik_{label}"].to_numpy() for label in range(3)]
    )
    counts = np.zeros(log_probs.shape, np.int64)
    paths, boundaries = shard["paths"][0].values, []
    for packed_codes in shard["codes"][0]:
        codes = np.frombuffer(packed_codes.as_py(), np.int32)
        start, end = find_best_boundaries(log_probs.take(codes, axis=1))
        loglik = 0.0
        for label, section_codes in enumerate(np.split(codes, [start, end])):
            np.add.at(counts[label], section_codes, 1)
            loglik += log_probs[label].take(section_codes).sum()
        boundaries.append((len(codes), start, end, loglik))
    result = _to_single_row_batch(
        cuts=pa.StructArray.from_arrays(
            [paths, *zip(*boundaries)],
            ["path", "n_tokens", "body_from", "body_to", "loglik"],
        ),
        counts=pa.StructArray.from_arrays(
            [vocabulary["term"].combine_chunks(), *counts],
            ["term", "cnt_0", "cnt_1", "cnt_2"],
        ),
    )
    return pa.Table.from_batches([result])


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
