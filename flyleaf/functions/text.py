"""Word counting, text normalisation and tokenisation."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collate,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    try_element_at,
    when,
)

from flyleaf.functions.patterns import char_class
from flyleaf.settings import MODEL, LengthBand, require_positive

_SEPARATORS = string.whitespace + string.punctuation.replace("'", "")
_SEPARATOR_PATTERN = char_class(_SEPARATORS)
_TERM_CHAR_PATTERN = char_class(string.ascii_lowercase + string.digits)
_WORDS_PER_CHUNK = 256


def word_count(text: Column) -> Column:
    """Count the words in raw text, where a word is a run of ASCII letters, digits and underscores.

    If the text is empty or has non-word characters before its first word, a leading empty token
    adds one to the count. Words are matched in chunks to avoid allocating a string for each word.
    """

    def count_words(chunks: Column) -> Column:
        last_chunk_count = regexp_count(try_element_at(chunks, lit(-1)), lit(r"\w+"))
        leading_empty = substring(text, 1, 1).rlike(r"\W").cast("long")
        total = (
            (size(chunks).cast("long") - 1) * _WORDS_PER_CHUNK
            + last_chunk_count
            + leading_empty
        )
        return coalesce(total, (text == "").cast("long"))

    chunk_pattern = rf"(?:\w+\W*){{1,{_WORDS_PER_CHUNK}}}+"
    return transform(
        array(regexp_extract_all(text, lit(chunk_pattern), 0)), count_words
    )[0]


def has_bytes_for_words(text: Column, n_words: int) -> Column:
    """Return whether the text has enough bytes for ``n_words`` words, without scanning it."""
    return octet_length(text) >= 2 * (n_words - 1)


def has_min_words(text: Column, n_words: int) -> Column:
    """Return ``word_count(text) >= n_words``, short-circuiting once that many words are found."""
    if n_words < 2:
        return word_count(text) >= n_words
    has_enough_words = text.rlike(rf"\A(?:\w*\W+){{{n_words - 1}}}+\w")
    return has_bytes_for_words(text, n_words) & has_enough_words


def too_short(text: Column, band: LengthBand) -> Column:
    """Return whether the raw text's word count is below the band's lower bound."""
    return ~has_min_words(text, band.low)


def too_long(text: Column, band: LengthBand) -> Column:
    """Return whether the raw text's word count is above the band's upper bound."""
    return lit(False) if band.high is None else has_min_words(text, band.high + 1)


def is_in_length_band(n_words: Column, band: LengthBand) -> Column:
    """Return whether a word count is within the band, bounds included."""
    return (
        n_words >= band.low
        if band.high is None
        else n_words.between(band.low, band.high)
    )


def lower_case(text: Column | str) -> Column:
    """Lower-case text regardless of the JVM locale. Plain ``lower`` gives a dotless i in the Turkish locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize(text: Column) -> Column:
    """Lower-case text and collapse each run of ASCII whitespace and punctuation into one space.

    Apostrophes are preserved and the result is not trimmed. The pattern skips single spaces, which
    need no replacement.
    """
    return regexp_replace(
        lower_case(text), f"{_SEPARATOR_PATTERN}(?:{_SEPARATOR_PATTERN}+|(?<! ))", " "
    )


def normalize_phrase(phrase: str) -> str:
    """Apply the rules of ``normalize`` to a Python string, and trim leading and trailing spaces."""
    return re.sub(f"[{re.escape(_SEPARATORS)}]+", " ", phrase.lower()).strip(" ")


def words(text: Column, min_length: int = 1) -> Column:
    """Extract the runs of ASCII letters, digits and underscores from raw text, preserving order and case."""
    require_positive("min_length", min_length)
    return regexp_extract_all(text, lit(rf"\w{{{min_length},}}"), 0)


def term_pattern(min_length: int) -> str:
    """Return the regex that matches one model token."""
    require_positive("min_length", min_length)
    return f"{_TERM_CHAR_PATTERN}{{{min_length},}}"


def terms(lowercase_text: Column, min_length: int = MODEL.min_length) -> Column:
    """Tokenise lower-case text into runs of at least ``min_length`` characters from a-z and 0-9, in order.

    Dropping short words is a cheap approximation of stop-word removal.
    """
    return regexp_extract_all(lowercase_text, lit(term_pattern(min_length)), 0)


def parse_unsigned_int(text: Column) -> Column:
    """Parse a string of 1 to 9 ASCII digits as an integer; return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
