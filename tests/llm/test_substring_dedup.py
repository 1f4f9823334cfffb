"""Tests for content-defined chunking and substring deduplication."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest

from flyleaf.llm import substring_dedup
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, made_up


def reference_chunks(words, window):
    """Return the word range of each chunk, using a rolling gear hash computed byte by byte."""
    rolling_hash, word_end_hashes = 0, []
    for word in words:
        for byte in f"{word} ".encode():
            rolling_hash = (
                (rolling_hash << 1) + int(substring_dedup._GEAR_TABLE[byte])
            ) % 2**16
        word_end_hashes.append(rolling_hash)
    boundaries = {
        min(range(i, i + window), key=word_end_hashes.__getitem__) + 1
        for i in range(len(words) - window + 1)
    }
    return list(pairwise(sorted({0, *boundaries, len(words)})))


def compute_expected_rows(rows):
    seen, results = set(), {}
    for doc_id, text in brute_force.sort_distinct_documents(rows):
        words = brute_force.words(text)
        bounds, removed = [0, *(stop for _, stop in reference_chunks(words, 10))], [
            False
        ] * len(words)
        runs = {
            (a, next(b for b in bounds if b - a >= 25))
            for a in bounds
            if len(words) - a >= 25
        }
        runs |= {
            (next(a for a in reversed(bounds) if b - a >= 25), b)
            for b in bounds
            if b >= 25
        }
        for start, stop in sorted(runs):
            if tuple(words[start:stop]) in seen:
                removed[start:stop] = [True] * (stop - start)
            seen.add(tuple(words[start:stop]))
        removed_flags = iter(removed)
        cleaned_text = text and re.sub(
            r"\S+\s*",
            lambda match: "" if next(removed_flags) else match[0],
            text,
            flags=re.ASCII,
        )
        results[doc_id, text] = (doc_id, cleaned_text, sum(removed))
    return [results[row] for row in rows]


def test_insertion_changes_only_nearby_chunks():
    rng = random.Random(7)
    text = made_up.generate_text(rng, 2000).encode()
    *_, before = substring_dedup.chunk_runs(text, 10, 1)
    *_, after = substring_dedup.chunk_runs(
        b"new words " + text[:5000] + b"x" + text[5000:], 10, 1
    )
    assert len(np.setdiff1d(before, after)) <= 8


@pytest.mark.parametrize("settings", [{}, made_up.NO_BROADCAST_CONF])
def test_edge_case_rows_match_sequential_reference(spark, configured, settings):
    rows = made_up.odd_texts()
    with configured(settings):
        cleaned = substring_dedup.remove_repeats(made_up.corpus(spark, rows))
        assert_rows_equal(
            made_up.check_extra_columns_and_collect(
                cleaned, "doc_id", "text", "n_words_removed"
            ),
            compute_expected_rows(rows),
        )


def test_removes_only_later_duplicates_of_fifty_word_passages(spark):
    rng = random.Random(8)
    passages = [made_up.words(rng, 50) for _ in range(100)]
    passages += [rng.choices("abcdefghijklmnop", k=50) for _ in range(100)]
    phrase = made_up.words(rng, 20)
    injected = [
        (rng.randrange(40), passage) for passage in passages * 3 + [phrase] * 20
    ]
    texts = [
        " ".join(
            [
                *made_up.words(rng, offset),
                *passage,
                *made_up.words(rng, rng.randrange(40)),
            ]
        )
        for offset, passage in injected
    ]

    cleaned = substring_dedup.remove_repeats(
        made_up.corpus(spark, list(enumerate(texts)))
    )
    for doc_id, text, spans in made_up.check_extra_columns_and_collect(
        cleaned, "doc_id", "text", "removed_spans"
    ):
        if len(passages) <= doc_id < 3 * len(passages):
            (span,), start = spans, injected[doc_id][0]
            assert min(span["stop"], start + 50) - max(span["start"], start) >= 25
            assert start - 3 <= span["start"] and span["stop"] <= start + 53
        else:
            assert (text, spans) == (texts[doc_id], [])


def test_removed_spans_are_bounded_by_exhaustive_window_search(spark):
    rng = random.Random(31)
    source_words = made_up.words(rng, 600)

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randrange(120)] + made_up.words(
            rng, rng.randrange(20)
        )

    texts = [
        [word for _ in range(rng.randrange(5)) for word in sample_excerpt()]
        for _ in range(60)
    ]
    cleaned = substring_dedup.remove_repeats(
        made_up.corpus(spark, list(enumerate(map(" ".join, texts))))
    )
    spans = dict(
        made_up.check_extra_columns_and_collect(cleaned, "doc_id", "removed_spans")
    )
    seen = set()
    n_long_repeats = 0
    for doc_id, words in enumerate(texts):
        repeats = {25: [], 50: []}
        for width, start in (
            (width, start)
            for width in repeats
            for start in range(len(words) - width + 1)
        ):
            if (window := tuple(words[start : start + width])) in seen:
                repeats[width].append(set(range(start, start + width)))
            seen.add(window)
        removed = {
            position
            for span in spans[doc_id]
            for position in range(span["start"], span["stop"])
        }
        assert removed <= set().union(*repeats[25]) and all(
            len(removed & window) >= 25 for window in repeats[50]
        )
        n_long_repeats += len(repeats[50])
    assert n_long_repeats > 500


def test_chunks_from_separate_documents_do_not_form_a_duplicate(spark):
    words = made_up.words(random.Random(20), 300)
    chunks = [words[start:stop] for start, stop in reference_chunks(words, 10)]
    texts = [
        " ".join(doc_words) for doc_words in [*chunks, words[100:160], words, words]
    ]
    cleaned = substring_dedup.remove_repeats(
        made_up.corpus(spark, list(enumerate(texts)))
    )
    spans = dict(
        made_up.check_extra_columns_and_collect(cleaned, "doc_id", "removed_spans")
    )
    *fragment_spans, first_copy_spans, second_copy_spans = (
        spans[doc_id] for doc_id in range(len(texts))
    )
    assert not any(fragment_spans)
    (span,) = first_copy_spans
    assert 100 <= span["start"] <= 116 and 151 <= span["stop"] <= 160
    assert second_copy_spans == [{"start": 0, "stop": 300}]


def test_rejects_window_too_wide_for_min_words(spark):
    with pytest.raises(ValueError, match="cannot find"):
        substring_dedup.find_repeated_spans(
            made_up.corpus(spark, []), min_words=20, window=10
        )
