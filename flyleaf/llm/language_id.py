"""Language identification using bit-sliced Bloom filters of character n-grams, one per language.

All filters share the same hash functions, and each slot stores one bit per filter. Two lookups and a
bitwise AND therefore give the bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

import sys
import warnings
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, pmod, struct, xxhash64

from flyleaf.llm import batches
from flyleaf.llm.documents import with_struct_fields
from flyleaf.operators.scaling import lookup_join, materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 21
_NGRAM_HASH_MULTIPLIER = np.uint32(0x01000193)
_PROBE_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, where bit ``i % 8`` of ``slots[slot, i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def count_bits(self, masks: np.ndarray) -> np.ndarray:
        """Count, for each language, the masks in which its bit is set."""
        counts = [
            np.bincount(column, minlength=256) @ _BYTE_TO_BITS for column in masks.T
        ]
        return np.concatenate(counts)[: len(self.languages)]

    def false_positive_rates(self) -> np.ndarray:
        return (self.count_bits(self.slots) / len(self.slots)) ** len(
            _PROBE_MULTIPLIERS
        )

    def hit_rates(self, grams: np.ndarray) -> np.ndarray:
        """Return the fraction of the n-grams found in each filter, including false positives."""
        first_masks, second_masks = (
            self.slots.take(probe, axis=0) for probe in _probe_slots(grams)
        )
        return self.count_bits(first_masks & second_masks) / len(grams)


def fit(
    docs: DataFrame,
    rows_per_language: int = 4000,
    min_frequency: float = 5e-6,
    min_frequency_ratio: float = 0.25,
) -> LanguageBloomFilters:
    """Train on the rows that have a ``lang`` and a text containing letters. If there are none, the model is empty.

    A language with more than ``rows_per_language`` rows is downsampled by hash to about that many.
    Its filter holds the n-grams of 2 to 4 characters whose relative frequency in that language is at least
    ``min_frequency``, which bounds their number, and at least ``min_frequency_ratio`` times their maximum
    across languages, which excludes noise from quotations and mislabelled rows.

    Any number of languages is supported. Filters are built on the executors and take 256 KiB each, regardless of corpus size.
    """
    labelled = docs.filter(col("lang") != UNDETERMINED).select("doc_id", "lang", "text")
    row_counts = materialize(labelled.groupBy("lang").count())
    with_counts = lookup_join(labelled, row_counts, ["lang"], "doc_id")
    sample = with_counts.filter(
        pmod(xxhash64("doc_id", "text"), col("count")) < rows_per_language
    )
    texts = sample.filter("text IS NOT NULL").select(
        "lang", make_valid_utf8("text").alias("text")
    )
    partial_counts = texts.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )

    totals = sorted(counts.groupBy("lang").agg(F.sum("n")).collect())
    columns = {
        "number": range(len(totals)),
        "lang": [row[0] for row in totals],
        "total": [row[1] for row in totals],
    }
    language_lookup = docs.sparkSession.createDataFrame(
        pa.table(columns), "number long, lang string, total long"
    )
    frequencies = lookup_join(counts, language_lookup, ["lang"], "gram").withColumn(
        "frequency", col("n") / col("total")
    )
    frequent_ngrams = frequencies.filter(col("frequency") >= min_frequency)
    with_max_frequency = frequent_ngrams.withColumn(
        "greatest", F.max("frequency").over(Window.partitionBy("gram"))
    )
    selected_ngrams = with_max_frequency.filter(
        col("frequency") >= min_frequency_ratio * col("greatest")
    )

    by_byte = selected_ngrams.selectExpr(
        "number div 8 AS byte", "number % 8 AS bit", "gram"
    ).groupBy("byte")
    slots = np.zeros((1 << _SLOT_BITS, len(totals) // 8 + 1), np.uint8)
    for byte_index, compressed in by_byte.applyInArrow(
        _build_filter_slots, "byte long, packed binary"
    ).collect():
        slots[:, byte_index] = np.frombuffer(zlib.decompress(compressed), np.uint8)
    return LanguageBloomFilters(tuple(columns["lang"]), slots)


def identify_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed independently from each full text without a shuffle.

    A language's score is the fraction of the text's n-grams found in its filter, corrected for the filter's
    false positive rate. The highest-scoring language is predicted, with ties broken alphabetically. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Time and memory are linear in text length. Empty input returns no rows.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(
        (filters.languages, filters.slots)
    )

    def make_kernel() -> batches.Kernel:
        local_filters = LanguageBloomFilters(*broadcast_filters.value)
        return partial(
            _predict_language,
            local_filters,
            local_filters.false_positive_rates(),
            _build_letter_table(),
        )

    return with_struct_fields(
        docs, batches.map_texts(make_kernel, "lang_pred string, score double")
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.25
) -> DataFrame:
    """Return, unchanged, the rows whose text scores at least ``min_score`` for a trained language.

    If the model is empty, texts cannot be scored, so all rows containing a letter are kept, with a warning.
    """
    if not filters.languages:
        docs_with_letters = docs.filter(col("text").rlike(r"\p{L}"))
        if not docs_with_letters.isEmpty():
            warnings.warn(
                "no language was learned, so no text is rejected for its language; label some rows in lang"
            )
        return docs_with_letters
    scored = identify_language(docs.select(struct("*").alias("row"), "text"), filters)
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _build_letter_table() -> np.ndarray:
    """Build a boolean lookup table of which Unicode code points are letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _hash_ngrams(text: str, letter_table: np.ndarray) -> np.ndarray:
    """Hash a text's n-grams after lowercasing, padding with spaces and collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letter_table.take(code_points)
    code_points = np.where(is_letter, code_points, np.uint32(batches.SPACE))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    hashes_by_length = [code_points]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            hashes_by_length[-1][:-1] * _NGRAM_HASH_MULTIPLIER + code_points[offset:]
        )
    return np.concatenate(hashes_by_length[1:])


def _probe_slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> 15)
    return [
        (mixed * multiplier) >> (32 - _SLOT_BITS) for multiplier in _PROBE_MULTIPLIERS
    ]


def _count_ngrams(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in labelled:
        for lang in batch["lang"].unique():
            for texts in batches.slice_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 2 << 20
            ):
                hashes = np.concatenate(
                    [_hash_ngrams(text, letter_table) for text in texts.to_pylist()]
                )
                grams, counts = np.unique(hashes, return_counts=True)
                columns = [pa.repeat(lang, len(grams)), grams.astype(np.int64), counts]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _build_filter_slots(grams: pa.Table) -> pa.Table:
    """Build one compressed byte column of the slot table, holding the filters for up to eight languages."""
    column = np.zeros(1 << _SLOT_BITS, np.uint8)
    for probe in _probe_slots(grams["gram"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(column, probe, (1 << grams["bit"].to_numpy()).astype(np.uint8))
    return pa.table({"byte": grams["byte"][:1], "packed": [zlib.compress(column, 1)]})


def _predict_language(
    filters: LanguageBloomFilters,
    chance: np.ndarray,
    letter_table: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    languages = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    for i, text in enumerate(texts.to_pylist()):
        grams = _hash_ngrams(text, letter_table)
        if len(grams) and filters.languages:
            corrected_scores = np.clip(
                (filters.hit_rates(grams) - chance) / (1 - chance), 0, 1
            )
            languages[i], scores[i] = (
                filters.languages[corrected_scores.argmax()],
                corrected_scores.max(),
            )
    return batches.to_struct_array(lang_pred=pa.array(languages), score=scores)
