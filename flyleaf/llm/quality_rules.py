"""Heuristic quality rules: a table of thresholds, compiled into one expression of built-in functions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from flyleaf.llm.documents import let, text_or_empty, with_struct_fields


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= count / per <= high``. A ratio with nothing to divide by is 0."""

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = math.inf

    def fails(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per:
            value = zeroifnull(try_divide(value, counts[self.per]))
        return ~value.between(self.low, self.high)


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.5),
)

# After the filters of Rae et al., "Scaling Language Models" (2021), appendix A.1.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("few_letters", "n_lettered_words", "n_words", low=0.8),
    Rule("capitals", "n_capital_words", "n_words", high=0.5),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this are from have not "
    "le la les de des du un une et en que qui est dans pour sur avec par au pas "
    "der die das den dem und ist nicht mit von zu ein eine auf für sich im auch "
    "el los las y del se por con una para no es al lo su"
).split()


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Measure every text and hold it against ``BASE_RULES`` and ``rules``, in one pass without a shuffle.

    Adds the counts that rules can name (see ``_counts``), ``failed_rules`` in table order,
    ``base_failed`` and ``kept``. A value on a threshold passes. Null and empty texts count 0
    throughout and fail as too short; no text is too long. Each row is judged on its text alone.
    """
    stop_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def verdict(counts: Column) -> Column:
        def failures(table: Sequence[Rule]) -> Column:
            return array_compact(
                array(*(when(rule.fails(counts), rule.name) for rule in table))
            )

        failed = failures([*BASE_RULES, *rules])
        judged = counts.withField("base_failed", size(failures(BASE_RULES)) > 0)
        return judged.withField("kept", size(failed) == 0).withField(
            "failed_rules", failed
        )

    parts = struct(
        regexp_extract_all(text_or_empty(), lit(r"\S+"), 0).alias("words"),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")).alias(
            "lines"
        ),
    )
    counts = let(
        parts, lambda bound: _counts(bound["words"], bound["lines"], stop_forms)
    )
    return with_struct_fields(docs, let(counts, verdict))


def _counts(words: Column, lines: Column, stop_words: Sequence[str]) -> Column:
    """Everything that rules can refer to. Only lines with a word count as lines."""

    def matching(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text_or_empty(), lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        "n_lettered_words": matching(words, r"\p{L}"),
        "n_capital_words": regexp_count(
            text_or_empty(), lit(r"\p{Lu}(?<!\S.)\p{Lu}++(?!\p{L})")
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
        "n_lines": size(lines),
        "n_bullet_lines": matching(lines, r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": matching(lines, r"(?s)\A.*+(?<=(?:\.\.\.|…)\s?)"),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """How many of four or more words lie in a three-word window that occurs twice or more.

    Sorting the windows puts equal ones side by side, so a long text costs n log n comparisons.
    """
    n_windows = size(words) - 2
    shifted = [F.slice(words, start, n_windows) for start in (1, 2, 3)]
    windows = arrays_zip(*shifted, sequence(lit(1), n_windows))

    def count_covered(ordered: Column) -> Column:
        def equals_previous(place: Column) -> Column:
            this = ordered[place]
            previous = ordered[place - 1]
            return (
                (this["1"] == previous["1"])
                & (this["2"] == previous["2"])
                & (this["0"] == previous["0"])
            )

        def words_of_both(place: Column) -> Column:
            return array(
                *(
                    ordered[place - back]["3"] + step
                    for back in (0, 1)
                    for step in range(3)
                )
            )

        repeats = F.filter(sequence(lit(1), n_windows - 1), equals_previous)
        return size(array_distinct(flatten(transform(repeats, words_of_both))))

    return let(sort_array(windows), count_covered)
