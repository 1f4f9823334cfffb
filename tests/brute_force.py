"""Brute-force reference implementations in plain Python, using exhaustive search and exact fractions."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction

from flyleaf.settings import Archive

PROBABILITY_FLOOR = Fraction(1, 10**8)
ARCHIVE_NAME = "project quillmere"
CLOSING_PATTERN = r"end.{1,10}" + ARCHIVE_NAME
SMALL_PRINT_HEADER_END_PATTERN = r"\*end the small print.{0,30}\*ver.{0,10}\*end\*"
SMALL_PRINT_BODY_START_PATTERN = (
    r"\*end the small print (for public domain)?.{0,10}\*ver.{0,10}\*end\*"
)
START_BANNER_PATTERN = r"\*\*\* start .{0,8}?project quillmere .{1,70}\*\*\*"
NOTICE_PATTERN = r"this file should be named .{0,10}\."

Model = list[Counter]


def word_count(text: str) -> int:
    n_words = len(re.findall(r"\w+", text, re.ASCII))
    return n_words + (
        text == "" or (n_words > 0 and not re.match(r"\w", text, re.ASCII))
    )


def normalize(text: str) -> str:
    separators = string.whitespace + string.punctuation.replace("'", "")
    return re.sub(
        " +", " ", "".join(" " if c in separators else c for c in text.lower())
    )


def tokens(text: str | None) -> list[str]:
    return re.findall("[a-z0-9]{5,}", (text or "").lower())


def held_out(path: str, archive: Archive) -> bool:
    key = path.lower().replace(archive.path_prefix, "").replace(".txt", "")
    return hashlib.md5(f"123:{key}".encode()).hexdigest() < "4ccccccd"


def header_cuts(
    text: str, archive: Archive, punctuated: bool = False
) -> tuple[int | None, int | None]:
    """Return the offsets of the header end and the body start."""

    def find_spans(pattern: str, window: int) -> list[tuple[int, int]]:
        matches = (
            re.compile(pattern, re.DOTALL).match(text, start)
            for start in range(window + 1)
        )
        return [match.span() for match in matches if match]

    phrases = [
        phrase.replace("<name>", ARCHIVE_NAME) for phrase in archive.header_phrases
    ]
    ranked_patterns = [
        SMALL_PRINT_HEADER_END_PATTERN,
        START_BANNER_PATTERN,
    ] * punctuated + phrases
    spans_by_rank = [
        find_spans(pattern, 0 if pattern == ARCHIVE_NAME else archive.header_window)
        for pattern in ranked_patterns
    ]
    body_patterns = [
        SMALL_PRINT_BODY_START_PATTERN,
        START_BANNER_PATTERN,
    ] * punctuated + phrases
    body_spans = [
        span
        for pattern in body_patterns
        for span in find_spans(pattern, archive.header_window)
    ]
    return next((spans[-1][1] for spans in spans_by_rank if spans), None), (
        max(body_spans)[1] if body_spans else None
    )


def footer_cuts(
    text: str, archive: Archive, punctuated: bool = False
) -> tuple[int, int]:
    """Return the offsets of the body end and the footer start."""

    def find_starts(pattern: str, window: int = archive.footer_window) -> list[int]:
        suffix_regex = re.compile(f"{pattern}.{{0,{window}}}", re.DOTALL)
        return [
            start for start in range(len(text)) if suffix_regex.fullmatch(text, start)
        ]

    body_ends = (
        find_starts(CLOSING_PATTERN)
        + find_starts(NOTICE_PATTERN + "(txt|zip)") * punctuated
    )
    footer_only_starts = (
        find_starts(ARCHIVE_NAME)
        + find_starts(NOTICE_PATTERN + "txt", archive.notice_window) * punctuated
    )
    return min(body_ends, default=len(text)), min(
        body_ends + footer_only_starts, default=len(text) - 1
    )


def is_in_length_band(raw_text: str | None, archive: Archive) -> bool:
    return (
        raw_text is not None
        and archive.band.low <= word_count(raw_text) <= archive.band.high
    )


def split_sections(raw_text: str | None, archive: Archive) -> list[str]:
    """Split a book into header, body and footer, or return an empty list if it is unusable."""
    text = normalize(raw_text) if is_in_length_band(raw_text, archive) else ""
    header_end, body_start = header_cuts(text, archive)
    if header_end is None:
        return []
    remainder = text[body_start:]
    body = remainder[: footer_cuts(remainder, archive)[0]]
    return (
        [text[:header_end], body, text[footer_cuts(text, archive)[1] :]] if body else []
    )


def fit(examples: Iterable[tuple[int, list[str]]]) -> Model:
    model = [Counter(), Counter(), Counter()]
    for label, example_tokens in examples:
        model[label].update(example_tokens)
    return model


def likelihood(counts: Counter, block: list[str]) -> Fraction:
    total = counts.total()
    return math.prod(
        Fraction(counts[term], total) if counts[term] else PROBABILITY_FLOOR
        for term in block
    )


def predict(model: Model, block: list[str]) -> int:
    scores = [likelihood(counts, block) for counts in model]
    return scores.index(max(scores)) if scores.count(max(scores)) == 1 else 2


def confusion_matrix(
    model: Model, examples: Iterable[tuple[int, list[str]]], block_size: int
) -> list[tuple]:
    cells = Counter(
        (label, predict(model, example_tokens[end - block_size : end]))
        for label, example_tokens in examples
        for end in range(block_size, len(example_tokens) + 1, block_size)
    )
    return [
        (actual, *(cells[actual, predicted] for predicted in range(3)))
        for actual in range(3)
    ]


def best_cuts(model: Model, book_tokens: list[str]) -> tuple[int, int, float]:
    """Search all boundary pairs and return the most likely body start and end, with their log-likelihood."""
    n = len(book_tokens)
    header, body, footer = (
        [Fraction(likelihood(counts, book_tokens[:i])) for i in range(n + 1)]
        for counts in model
    )
    max_likelihood, neg_start, end = max(
        (header[i] * body[j] / body[i] * footer[n] / footer[j], -i, j)
        for j in range(n + 1)
        for i in range(j + 1)
    )
    return (
        -neg_start,
        end,
        math.log(max_likelihood.numerator) - math.log(max_likelihood.denominator),
    )


def learned_markers(
    books: Iterable[tuple[str, int, int]], archive: Archive, tolerance: int = 50
) -> list[tuple]:
    """Greedily select markers from all candidate phrases in ``(normalised text, body start, body end)`` tuples."""
    hits_by_side: dict[str, list[dict[str, bool]]] = {"header": [], "footer": []}
    for text, body_start, body_end in books:
        word_spans = [match.span() for match in re.finditer("[^ ]+", text)]
        phrase_spans = [
            (start, end)
            for i, (start, _) in enumerate(word_spans)
            for _, end in word_spans[i : i + 4]
        ]
        header_spans = [(a, b) for a, b in phrase_spans if a <= archive.header_window]
        footer_spans = [
            (a, b)
            for a, b in reversed(phrase_spans)
            if len(text) - b <= archive.footer_window
        ]
        hits_by_side["header"].append(
            {text[a:b]: abs(b - body_start) <= tolerance for a, b in header_spans}
        )
        hits_by_side["footer"].append(
            {text[a:b]: abs(a - body_end) <= tolerance for a, b in footer_spans}
        )

    markers = []
    for side, unmatched_books in hits_by_side.items():
        for rank in range(1, len(unmatched_books) + 1):
            counts = Counter(
                outcome for book in unmatched_books for outcome in book.items()
            )
            scored = (
                (
                    counts[candidate, False] - counts[candidate, True],
                    -candidate.count(" "),
                    candidate,
                )
                for candidate, _ in counts
            )
            loss, _, phrase = min(scored, default=(0, 0, ""))
            if -loss < 2 or -100 * loss < len(hits_by_side[side]):
                break
            unmatched_books = [book for book in unmatched_books if phrase not in book]
            markers.append(
                (
                    side,
                    rank,
                    phrase,
                    counts[phrase, True],
                    counts[phrase, False],
                    len(unmatched_books),
                )
            )
    return markers


def split_paragraphs(text: str) -> list[str]:
    paragraphs, n_newlines = [""], 0
    for char in re.findall(r"\r\n|.", text, re.DOTALL):
        is_newline = char in ("\r\n", "\r", "\n")
        if n_newlines >= 2 and not is_newline:
            paragraphs.append("")
        paragraphs[-1] += char
        n_newlines = n_newlines + 1 if is_newline else 0
    return paragraphs if text else []


def extract_readable_story(
    boilerplate_counts: Counter, story_counts: Counter, text: str
) -> tuple[int, int, int, str]:
    """Return the paragraph count, the most likely story start and end over all pairs, and the story text."""
    paragraphs = split_paragraphs(text)
    odds = [
        Fraction(likelihood(story_counts, tokens(paragraph)))
        / likelihood(boilerplate_counts, tokens(paragraph))
        for paragraph in paragraphs
    ]
    _, neg_start, end = max(
        (math.prod(odds[i:j]), -i, j)
        for j in range(len(paragraphs) + 1)
        for i in range(j + 1)
    )
    return len(paragraphs), -neg_start, end, "".join(paragraphs[-neg_start:end])
