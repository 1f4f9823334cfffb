"""Helpers for building Java regular expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    printf,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)


def escape_literal(text: str) -> str:
    """Escape ``text`` so that it matches literally."""
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )


def char_class(characters: str) -> str:
    """Build a character class from the given characters.

    Java checks listed characters with a single table lookup but tests ranges sequentially, so
    listing every character makes scanning whole books about a third faster.
    """
    return f"[{escape_literal(characters)}]"


def literal_prefix(pattern: str) -> str:
    """Return the literal text before a pattern's first wildcard or group."""
    return re.sub(r"\\(.)", r"\1", re.match(r"(?:\\.|[^.(\[])*", pattern)[0])


def max_match_length(pattern: str) -> int:
    """Return an upper bound on the match length, assuming the pattern's only repetition is ``.{m,n}``."""
    return len(pattern) + sum(map(int, re.findall(r"\.\{\d+,(\d+)\}", pattern)))


def glob_to_regex(glob: Column) -> Column:
    """Convert a glob to a regex that matches whole paths. Neither ``*`` nor ``?`` matches a slash.

    Each segment between two ``*`` wildcards uses an atomic group to commit to its first match. This
    prevents catastrophic backtracking without changing which paths match.
    """
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*?]]", r"\\$0")
    segments = split(replace(escaped, lit("?"), lit("[^/]")), r"\*+")

    def segment_to_regex(segment: Column, index: Column) -> Column:
        template = (
            when(index == 0, "%s")
            .when(index == size(segments) - 1, "[^/]*%s")
            .otherwise("(?>[^/]*?%s)")
        )
        return printf(template, segment)

    return concat(
        lit(r"\A"), array_join(transform(segments, segment_to_regex), ""), lit(r"\z")
    )
