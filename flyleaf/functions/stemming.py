"""A lightweight English stemmer that removes inflections and the most common derivational suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Suffix rewrites, applied in order: plurals; -ness and -ly; -ed and -ing after a vowel; then the
# spelling changes those suffixes cause (carry/carried, hope/hoping, stop/stopped).
_STEMMING_RULES = (
    (r"(?<=..[^su])s$", ""),
    (r"(?<=....)(?:ness|ly)$", ""),
    (r"^(?=.{3,}(?:ed|ing)$)(.*[aeiouy].*?)(?:(?<!e)ed|ing)$", "$1"),
    (r"(?<=.[^aeiou])y$", "i"),
    (r"(?<=...)e$|([bdgmnprt])\1$", "$1"),
)


def stem(term: Column) -> Column:
    """Return the stem of a lower-case token. The stem groups related forms and may not be a real word."""
    for pattern, replacement in _STEMMING_RULES:
        term = regexp_replace(term, pattern, replacement)
    return term
