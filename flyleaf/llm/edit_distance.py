"""Word-level edit distance, with fast upper and lower bounds for long arrays. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    call_function,
    ceil,
    concat,
    concat_ws,
    decode,
    exists,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from flyleaf.llm.documents import let

# The range of code points with five hexadecimal digits, all of which are valid.
_FIRST_SYMBOL, _N_SYMBOLS = 0x10000, 0xF0000

_STRETCH_WORDS = 512


def word_edits(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance between two word arrays, or -1 if it exceeds ``max_edits``.

    Each word is encoded as one character using a 20-bit hash, so collisions hide about one edit in a million.
    """
    return call_function(
        "levenshtein",
        *(decode(_encode_words_as_chars(words), "UTF-32") for words in (a, b)),
        max_edits,
    )


def is_within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether ``word_edits`` is at most ``max_edits``, avoiding its quadratic cost for most pairs.

    Lines that differ only by substitutions, such as those generated from one template, are resolved in a
    single pass. Other long lines are checked against lower and upper bounds, both computed in roughly
    linear time. Their full distance is computed only if ``max_edits`` falls between the bounds.
    """
    is_long = greatest(size(a), size(b)) > _STRETCH_WORDS
    return (
        when(_hamming_upper_bound(a, b) <= max_edits, True)
        .when(is_long & (_edit_lower_bound(a, b) > max_edits), False)
        .when(is_long & (_anchored_upper_bound(a, b) <= max_edits), True)
        .otherwise(word_edits(a, b, max_edits) >= 0)
    )


def _hamming_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound: the number of mismatched positions plus the difference in length."""
    return size(
        array_remove(zip_with(a, b, lambda left, right: left.eqNullSafe(right)), True)
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Hash each word to a single character and return the result as UTF-32 bytes."""
    symbols = transform(
        words, lambda word: F.hex(_FIRST_SYMBOL + pmod(F.hash(word), lit(_N_SYMBOLS)))
    )
    return unhex(concat_ws("000", lit(""), symbols))


def _ngram_hashes(words: Column, width: int) -> Column:
    """Hash the n-gram of up to ``width`` words starting at each position."""
    return transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, width)))


def _edit_lower_bound(a: Column, b: Column) -> Column:
    """Return a lower bound, using the fact that one edit removes at most one unigram and two bigrams."""

    def count_missing(ngrams: Column) -> Column:
        return greatest(
            *(size(array_except(ngrams[side], ngrams[1 - side])) for side in (0, 1))
        )

    bounds = (
        let(array(_ngram_hashes(a, width), _ngram_hashes(b, width)), count_missing)
        / width
        for width in (1, 2)
    )
    return greatest(*bounds)


def _find_anchors(a: Column, b: Column) -> Column:
    """Return positions ``x`` in ``a`` and ``y`` in ``b`` of trigrams that occur once in each, ascending in both.

    For lines of n words, about sqrt(n) positions are sampled by content hash. When two anchors cross,
    as they do for a moved passage, the one with more crossings is dropped.
    """
    spacing = ceil(sqrt(greatest(size(a), size(b), lit(1))))

    def sample_trigrams(words: Column, side: int) -> Column:
        def to_struct(key: Column, position: Column) -> Column:
            return struct(
                key.alias("key"), lit(side).alias("side"), position.alias("place")
            )

        return F.filter(
            transform(_ngram_hashes(words, 3), to_struct),
            lambda trigram: trigram["key"] % spacing == 0,
        )

    def find_unique_matches(sorted_trigrams: Column) -> Column:
        def to_anchor(current: Column, i: Column) -> Column:
            before, candidate, after = (
                get(sorted_trigrams, i + offset) for offset in (-1, 1, 2)
            )
            is_shared = (current["key"] == candidate["key"]) & (
                current["side"] < candidate["side"]
            )
            is_unique = ~current["key"].eqNullSafe(before["key"]) & ~current[
                "key"
            ].eqNullSafe(after["key"])
            return when(
                is_shared & is_unique,
                struct(current["place"].alias("x"), candidate["place"].alias("y")),
            )

        return sort_array(
            F.filter(
                transform(sorted_trigrams, to_anchor), lambda anchor: anchor.isNotNull()
            )
        )

    def crosses(anchor: Column, other: Column) -> Column:
        return (anchor["x"] < other["x"]) != (anchor["y"] < other["y"])

    def with_crossing_counts(anchors: Column) -> Column:
        return transform(
            anchors,
            lambda p: p.withField(
                "n", size(F.filter(anchors, lambda q: crosses(p, q)))
            ),
        )

    def drop_crossings(anchors: Column) -> Column:
        return F.filter(
            anchors,
            lambda p: ~exists(anchors, lambda q: (q["n"] <= p["n"]) & crosses(p, q)),
        )

    return let(
        let(
            let(
                sort_array(concat(sample_trigrams(a, 0), sample_trigrams(b, 1))),
                find_unique_matches,
            ),
            with_crossing_counts,
        ),
        drop_crossings,
    )


def _anchored_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound: the sum of edit distances between consecutive anchors, computed in fixed-size chunks."""

    def split_at(words: Column, positions: Column) -> Column:
        starts = concat(array(lit(0)), positions)
        ends = concat(positions, array(size(words)))

        def slice_segments(encoded: Column) -> Column:
            return zip_with(
                starts,
                ends,
                lambda start, end: substring(encoded, 4 * start + 1, 4 * (end - start)),
            )

        return let(_encode_words_as_chars(words), slice_segments)

    def count_segment_edits(left: Column, right: Column) -> Column:
        def add_chunk_edits(acc: Column, start: Column) -> Column:
            chunks = (
                decode(substring(side, start + 1, 4 * _STRETCH_WORDS), "UTF-32")
                for side in (left, right)
            )
            return acc + levenshtein(*chunks)

        n_bytes = greatest(length(left), length(right))
        return aggregate(
            sequence(lit(0), n_bytes, lit(4 * _STRETCH_WORDS)), lit(0), add_chunk_edits
        )

    edits = let(
        _find_anchors(a, b),
        lambda anchors: zip_with(
            split_at(a, anchors["x"]), split_at(b, anchors["y"]), count_segment_edits
        ),
    )
    return aggregate(edits, lit(0), lambda acc, n_edits: acc + n_edits)
