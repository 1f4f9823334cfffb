"""Header and footer markers, and SQL expressions that locate them in a book.

Positions are byte offsets into the UTF-8 text. Indexing by character requires a linear scan in
Spark, whereas slicing a byte range is a single copy, so searching and slicing cost a small fraction
of normalising the book. ``char_offset`` converts a position for display.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from flyleaf.functions import patterns, sql
from flyleaf.functions.text import normalize_phrase
from flyleaf.settings import NAME_PLACEHOLDER, Archive

# Regular expressions for the boilerplate banners, file-name notices and closing line.
SMALL_PRINT_HEADER_END_PATTERN = r"\*end the small print.{0,30}\*ver.{0,10}\*end\*"
SMALL_PRINT_BODY_START_PATTERN = (
    r"\*end the small print (for public domain)?.{0,10}\*ver.{0,10}\*end\*"
)
START_BANNER_PATTERN = r"\*\*\* start .{0,8}?<name> .{1,70}\*\*\*"
TXT_NOTICE_PATTERN = r"this file should be named .{0,10}\.txt"
ZIP_NOTICE_PATTERN = r"this file should be named .{0,10}\.zip"
CLOSING_LINE_PATTERN = r"end.{1,10}<name>"


@dataclass(frozen=True)
class HeaderMarker:
    """A phrase near the beginning of a book, or a ``pattern`` whose matches begin with the phrase.

    A marker may end the header, start the body, or both. With ``opening_only`` it ends the header
    only if it occurs at the start of the book.
    """

    phrase: str
    pattern: str | None = None
    ends_header: bool = True
    starts_body: bool = True
    opening_only: bool = False

    @property
    def length(self) -> int:
        """Upper bound on the length of a match, in characters."""
        return (
            patterns.max_match_length(self.pattern)
            if self.pattern
            else len(self.phrase)
        )


@dataclass(frozen=True)
class FooterMarker:
    """A pattern followed by at most ``window`` characters. It starts the footer and may end the body."""

    kind: str
    pattern: str
    window: int
    ends_body: bool = True

    @property
    def reach(self) -> int:
        """Upper bound on the distance from the start of a match to the end of the book."""
        return patterns.max_match_length(self.pattern) + self.window


def _substitute_name(pattern: str, name: str) -> str:
    return pattern.replace(NAME_PLACEHOLDER, patterns.escape_literal(name))


def _build_phrase_markers(
    archive: Archive, normalize_fn: Callable[[str], str]
) -> list[HeaderMarker]:
    return [
        HeaderMarker(
            normalize_fn(phrase.replace(NAME_PLACEHOLDER, archive.name)),
            opening_only=phrase == NAME_PLACEHOLDER,
        )
        for phrase in archive.header_phrases
    ]


def _build_name_markers(archive: Archive, name: str) -> list[FooterMarker]:
    return [
        FooterMarker(
            "closing",
            _substitute_name(CLOSING_LINE_PATTERN, name),
            archive.footer_window,
        ),
        FooterMarker(
            "name",
            _substitute_name(NAME_PLACEHOLDER, name),
            archive.footer_window,
            ends_body=False,
        ),
    ]


def _normalize_marker(phrase: str) -> str:
    if normalized := normalize_phrase(phrase):
        return normalized
    raise ValueError(f"nothing is left of the marker {phrase!r} in normalised text")


def header_markers(archive: Archive) -> list[HeaderMarker]:
    """Return the header markers in priority order, normalised to match normalised text."""
    return _build_phrase_markers(archive, _normalize_marker)


def punctuated_header_markers(archive: Archive) -> list[HeaderMarker]:
    """Return the header markers for text that retains its punctuation, in priority order."""

    def build_banner_marker(pattern: str, **flags: bool) -> HeaderMarker:
        return HeaderMarker(
            patterns.literal_prefix(pattern),
            _substitute_name(pattern, archive.name.lower()),
            **flags,
        )

    return [
        build_banner_marker(SMALL_PRINT_HEADER_END_PATTERN, starts_body=False),
        build_banner_marker(SMALL_PRINT_BODY_START_PATTERN, ends_header=False),
        build_banner_marker(START_BANNER_PATTERN),
        *_build_phrase_markers(archive, str.lower),
    ]


def footer_markers(archive: Archive) -> list[FooterMarker]:
    """Return the footer markers for normalised text: the closing line and the archive name alone."""
    return _build_name_markers(archive, _normalize_marker(archive.name))


def punctuated_footer_markers(archive: Archive) -> list[FooterMarker]:
    """Return the footer markers for text that retains its punctuation."""
    return [
        FooterMarker(
            "notice", TXT_NOTICE_PATTERN, archive.notice_window, ends_body=False
        ),
        FooterMarker("notice", TXT_NOTICE_PATTERN, archive.footer_window),
        FooterMarker("notice", ZIP_NOTICE_PATTERN, archive.footer_window),
        *_build_name_markers(archive, archive.name.lower()),
    ]


def slice_bytes(text: str, start: str | int, end: str) -> str:
    """Return SQL for the substring of a string or binary value between two byte offsets."""
    return f"string(substring(binary({text}), {start} + 1, {end} - ({start})))"


def char_offset(text: str, offset: str) -> str:
    """Return SQL that converts a byte offset to a character offset."""
    return f"bigint(length({slice_bytes(text, 0, offset)}))"


def tail(text: str, n_chars: int) -> str:
    """Return SQL for the last ``n_chars`` characters of a text.

    A UTF-8 character is at most four bytes, so only the last ``4 * n_chars`` bytes are scanned.
    """
    n_bytes = f"octet_length({text})"
    return f"right({slice_bytes(text, f'greatest({n_bytes} - {4 * n_chars}, 0)', n_bytes)}, {n_chars})"


def last_phrase_start(text: str, limit: str, phrase: str) -> str:
    """Return SQL for the offset of the last occurrence of a phrase starting before byte ``limit``.

    The offset is negative if there is no such occurrence.
    """
    phrase_bytes = len(phrase.encode())
    search_end = f"least({limit} + {phrase_bytes - 1}, octet_length({text}))"
    suffix = f"substring_index({slice_bytes(text, 0, search_end)}, {sql.quote_literal(phrase)}, -1)"
    return f"{search_end} - octet_length({suffix}) - {phrase_bytes}"


def last_match(text: str, phrase_start: str, marker: HeaderMarker) -> str:
    """Return SQL for ``struct(start, stop)`` of the marker's last match at or before ``phrase_start``, or null."""
    has_match = f"{phrase_start} >= 0"
    start = phrase_start
    stop = f"{phrase_start} + {len(marker.phrase.encode())}"
    if marker.pattern:
        # Pad or truncate to exactly `max_length` characters from `phrase_start`, so the lookahead
        # rejects matches that start outside the window: they have fewer characters remaining.
        phrase = patterns.escape_literal(marker.phrase)
        max_length = marker.length
        suffix = slice_bytes(text, phrase_start, f"{phrase_start} + {4 * max_length}")
        search_text = (
            f"{slice_bytes(text, 0, phrase_start)} || rpad({suffix}, {max_length}, ' ')"
        )
        pattern = sql.quote_literal(
            rf"(?s)\A(.*)(?={phrase})(?=.{{{max_length}}}){marker.pattern}"
        )
        start, stop = (
            f"octet_length(regexp_extract({search_text}, {pattern}, {group}))"
            for group in (1, 0)
        )
        has_match += f" AND {stop} > 0"
    return f"IF({has_match}, struct({start} AS start, {stop} AS stop), NULL)"


def bytes_from_marker(tail_text: str, marker: FooterMarker) -> str:
    """Return SQL for the byte count from the marker's leftmost in-window match to the end, or 0 if none."""
    pattern = sql.quote_literal(rf"(?s){marker.pattern}.{{0,{marker.window}}}+\z")
    return f"octet_length(regexp_extract({tail_text}, {pattern}, 0))"
