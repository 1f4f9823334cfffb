"""Executor-side n-gram scans for the template search, applied to small batches of books ``(text, ...)``."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from flyleaf.operators.token_scan import TokenizedTexts, tokenize_texts, slice_batches

COUNT_SCHEMA = "key long, words string, n_places long, n_deep long, least_book long, greatest_book long"
POSITIONS_SCHEMA = "path string, places binary"
SECTION_SCHEMA = "path string, section string, border long, runs array<long>"

_POSITION_DTYPE = np.dtype([("pos", "<i4"), ("n_runs", "<i4"), ("run", "<i8")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGrams(NamedTuple):
    """The ordered word n-grams of a batch, each with a 64-bit hash ``key``, a book ``row`` and a position ``pos``."""

    books: pa.RecordBatch
    words: TokenizedTexts
    n_runs: np.ndarray
    key: np.ndarray
    row: np.ndarray
    pos: np.ndarray

    def only(self, selection: np.ndarray) -> NGrams:
        return self._replace(
            key=self.key[selection], row=self.row[selection], pos=self.pos[selection]
        )

    def book(self) -> np.ndarray:
        return self.books["book"].to_numpy()[self.row]

    def is_deep(self, windows: tuple[int, int]) -> np.ndarray:
        """Return a mask of the n-grams outside both the header and footer ``windows``, given in characters."""
        n_chars = self.books["n_chars"].fill_null(0).to_numpy()[self.row]
        offset = self.pos / self.n_runs[self.row] * n_chars
        return (offset > windows[0]) & (n_chars - offset > windows[1])

    def spelled(self, length: int) -> pa.Array:
        starts = self.words.bounds[self.row] + self.pos
        words = (
            self.words.vocabulary.take(self.words.codes[starts + i])
            for i in range(length)
        )
        return pc.binary_join_element_wise(*words, " ")


def _iter_ngrams(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[NGrams]:
    for books in slice_batches(batches):
        words = tokenize_texts(books["text"], 1, lower=True)
        hashes = pd.util.hash_array(
            words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[words.codes]
        keys = hashes.copy()
        for i in range(1, length):
            keys *= _HASH_MULTIPLIER
            keys[:-i] += hashes[i:]
        n_ngrams = np.maximum(np.diff(words.bounds) - length + 1, 0)
        row = np.repeat(np.arange(len(books)), n_ngrams)
        pos = np.arange(len(row)) - (np.cumsum(n_ngrams) - n_ngrams)[row]
        yield NGrams(
            books,
            words,
            n_ngrams,
            keys.view(np.int64)[words.bounds[row] + pos],
            row,
            pos,
        )


def _iter_matching_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, keys: np.ndarray
) -> Iterator[tuple[NGrams, np.ndarray]]:
    """Yield the n-grams whose hash is in ``keys``, with their indices into ``keys``. The keys must be unique."""
    index = pd.Index(keys)
    for ngrams in _iter_ngrams(batches, length):
        key_indices = index.get_indexer(ngrams.key)
        matches = np.flatnonzero(key_indices >= 0)
        yield ngrams.only(matches), key_indices[matches]


def extract_edge_ngrams(
    batches: Iterable[pa.RecordBatch], length: int, windows: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(book, item)`` for each n-gram within the header or footer window, where ``item`` is its hash key."""
    for ngrams in _iter_ngrams(batches, length):
        edge_ngrams = ngrams.only(~ngrams.is_deep(windows))
        yield pa.record_batch({"book": edge_ngrams.book(), "item": edge_ngrams.key})


def count(
    batches: Iterable[pa.RecordBatch],
    length: int,
    windows: tuple[int, int],
    keys: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Count n-gram occurrences, yielding one ``COUNT_SCHEMA`` row for each of the ``keys`` found in the books."""
    n_occurrences, n_interior = np.zeros((2, len(keys)), np.int64)
    min_book, max_book = (
        np.full(len(keys), limit)
        for limit in (np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    )
    seen_chunks, text_chunks = [], []
    for ngrams, key_indices in _iter_matching_ngrams(batches, length, keys):
        unseen = np.flatnonzero(n_occurrences[key_indices] == 0)
        new_key_indices, first_indices = np.unique(
            key_indices[unseen], return_index=True
        )
        seen_chunks.append(new_key_indices)
        text_chunks.append(ngrams.only(unseen[first_indices]).spelled(length))
        np.add.at(n_occurrences, key_indices, 1)
        np.add.at(n_interior, key_indices[ngrams.is_deep(windows)], 1)
        np.minimum.at(min_book, key_indices, ngrams.book())
        np.maximum.at(max_book, key_indices, ngrams.book())
    if seen_chunks:
        seen_indices = np.concatenate(seen_chunks)
        stats = {
            "n_places": n_occurrences,
            "n_deep": n_interior,
            "least_book": min_book,
            "greatest_book": max_book,
        }
        key_columns = {
            "key": keys[seen_indices],
            "words": pa.concat_arrays(text_chunks),
        }
        yield pa.record_batch(
            key_columns | {name: values[seen_indices] for name, values in stats.items()}
        )


def locate_ngrams(
    batches: Iterable[pa.RecordBatch],
    length: int,
    keys: np.ndarray,
    ngram_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one ``POSITIONS_SCHEMA`` row per book containing any of the ``keys``, mapping them to ``ngram_ids``."""
    for ngrams, key_indices in _iter_matching_ngrams(batches, length, keys):
        positions = np.empty(len(key_indices), _POSITION_DTYPE)
        positions["pos"], positions["n_runs"], positions["run"] = (
            ngrams.pos,
            ngrams.n_runs[ngrams.row],
            ngram_ids[key_indices],
        )
        rows, first_indices = np.unique(ngrams.row, return_index=True)
        packed = pa.array(
            [chunk.tobytes() for chunk in np.split(positions, first_indices)[1:]],
            pa.binary(),
        )
        yield pa.record_batch(
            {"path": ngrams.books["path"].take(rows), "places": packed}
        )


def extract_section_ngrams(
    batches: Iterable[pa.RecordBatch], min_story: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``SECTION_SCHEMA`` rows from each ``path`` and its list of packed n-gram positions in ``places``."""
    for batch in batches:
        records = []
        for path, packed in zip(batch["path"].to_pylist(), batch["places"]):
            for section, ngram_ids in _split_header_footer(
                np.frombuffer(b"".join(packed.as_py()), _POSITION_DTYPE), min_story
            ):
                records.append((path, section, ngram_ids[-1], np.unique(ngram_ids)))
        if records:
            column_types = pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())
            yield pa.record_batch(
                list(map(pa.array, zip(*records), column_types)),
                ["path", "section", "border", "runs"],
            )


def _split_header_footer(
    positions: np.ndarray, min_story: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the common n-gram IDs of a book's header and footer, ordered by distance from that end of the book."""
    positions = positions[np.argsort(positions["pos"], kind="stable")]
    pos = positions["pos"].astype(np.int64)
    n_ngrams = positions["n_runs"]
    gaps = np.diff(pos, prepend=0, append=n_ngrams[-1])
    split_pos = np.append(pos, pos[-1] + 1)[_last_argmax(gaps)]
    in_header = (pos < split_pos) | (gaps.max() < min_story)
    for section, in_section, distances in ("header", in_header, pos + 1), (
        "footer",
        ~in_header,
        n_ngrams - pos,
    ):
        sorted_indices = np.flatnonzero(in_section)[
            np.argsort(distances[in_section], kind="stable")
        ]
        sorted_distances = distances[sorted_indices]
        score = 3 * np.arange(1, len(sorted_distances) + 1) - sorted_distances
        last_tie_index = (
            np.searchsorted(sorted_distances, sorted_distances, "right") - 1
        )
        score_drop = np.maximum.accumulate(score)[last_tie_index] - score
        score = score[np.maximum.accumulate(score_drop)[last_tie_index] < 3 * min_story]
        if len(score) and score.max() > -min_story:
            yield section, positions["run"][
                sorted_indices[: last_tie_index[_last_argmax(score)] + 1]
            ]


def _last_argmax(values: np.ndarray) -> int:
    return len(values) - 1 - int(values[::-1].argmax())


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
