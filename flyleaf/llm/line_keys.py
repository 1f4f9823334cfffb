"""The keys under which similar lines find each other. Built-in functions only.

Both functions take lines with a non-empty array ``words``, and replace that column by a row for each
of the line's keys: ``bucket``, and an ascending number ``nth`` that is 0 for the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode_outer,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zip_with,
)

_MIN_ARCS, _WORDS_PER_ARC = 12, 6

# A word weighs its bytes after the first, at most 7, since short words are common and tell little.
_MAX_WEIGHT, _BLOCK_WEIGHT = 7, 18

# Four bit planes can count this many votes.
_MAX_HASHES_PER_BIT = 15

# Word frequencies only order the pairs. Any order gives the same result, so rough counts will do.
_N_SLOTS, _COUNTED_SHARE = 1 << 16, 0.03


def simhash_blocks(lines: DataFrame) -> DataFrame:
    """The 64-bit blocks of each line's SimHash (Charikar, 2002), with sparse projections (Li et al., 2006).

    Every bit is the majority vote of word hashes. If all words voted on all bits, one edit in twenty
    words would flip a tenth of them, and only blocks too narrow to tell lines apart would stay equal.
    So the circle of hashes is cut into arcs, more for a longer line, and each arc with a word opens
    a block. The distinct words of that arc vote in it, joined by those of the next arcs until they
    weigh enough to make a chance match rare. An edit can then spoil only the few blocks in which its
    two words vote. By the pigeonhole principle, lines with more blocks than that have an equal one.
    """
    others = [name for name in lines.columns if name != "words"]
    seats = range(_MAX_HASHES_PER_BIT)

    def arc(word: str) -> str:
        return f"shiftright(shiftright({word}, 32) * n_arcs, 32)"

    # The low bits of a word's hash hold its weight.
    weighed = f"xxhash64(word) & ~{_MAX_WEIGHT} | least(octet_length(word) - 1, {_MAX_WEIGHT})"
    doublings = (
        f"greatest(int(ceil(log2(size(hashes) / {_MIN_ARCS * _WORDS_PER_ARC}))), 0)"
    )
    # Lambdas are interpreted, so the words that open an arc are picked as rows, in generated code.
    blocks = (
        lines.selectExpr(
            *others,
            f"sort_array(array_distinct(transform(words, word -> {weighed}))) AS hashes",
        )
        .selectExpr(
            "*",
            f"shiftleft({_MIN_ARCS}L, {doublings}) AS n_arcs",
            "size(hashes) AS n_words",
        )
        .selectExpr("*", f"hashes || slice(hashes, 1, {_MAX_HASHES_PER_BIT}) AS circle")
        .selectExpr("*", "posexplode_outer(hashes) AS (nth, opener)")
        .filter(f"nth = 0 OR {arc('opener')} != {arc('get(circle, nth - 1)')}")
        .selectExpr("*", f"slice(circle, nth + 1, {_MAX_HASHES_PER_BIT}) AS seated")
        .selectExpr("*", *(f"zeroifnull(get(seated, {k})) AS word_{k}" for k in seats))
        .selectExpr("*", *(f"{arc(f'word_{k}')} AS arc_{k}" for k in seats))
    )

    weights = [
        f"{f'weight_{k - 1} + ' if k else ''}(word_{k} & {_MAX_WEIGHT}) AS weight_{k}"
        for k in seats
    ]
    closings = [
        f"WHEN weight_{k - 1} >= {_BLOCK_WEIGHT} AND arc_{k - 1} != arc_{k} THEN {k}"
        for k in seats[1:]
    ]
    counted = blocks.selectExpr(
        "*", *weights, f"least(n_words, CASE {' '.join(closings)} END) AS n_voters"
    )

    # Empty seats vote all zeros and all ones in turn, which leaves the majority as it is.
    votes = [f"IF({k} < n_voters, word_{k}, {-(k % 2)}L)" for k in seats]
    while len(votes) > 1:
        names = [f"vote_{k}" for k in range(len(votes))]
        counted = counted.selectExpr(
            *others, "nth", *(f"{vote} AS {name}" for vote, name in zip(votes, names))
        )
        votes = _full_adder_carries(names)
    return counted.selectExpr(*others, "nth", f"{votes[0]} AS bucket")


def _full_adder_carries(planes: list[str]) -> list[str]:
    """Add up 2n + 1 numbers bit by bit with n full adders, and give the n carries."""
    return [
        f"({planes[k]} & {planes[k + 1]}) | (({planes[k]} | {planes[k + 1]}) & ({' ^ '.join(planes[:k])}))"
        for k in range(1, len(planes), 2)
    ]


def rarest_bigrams(lines: DataFrame, min_percent: int) -> DataFrame:
    """Each line's rarest pairs of adjacent words: so many that every line of similarity ``min_percent`` shares one.

    See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
    """
    hashed = lines.withColumn("words", transform("words", lambda word: xxhash64(word)))
    buckets = line_blocking_keys(
        col("words"), _estimate_word_weights(hashed), min_percent
    )
    return hashed.select("*", posexplode(buckets).alias("nth", "bucket")).drop("words")


def line_blocking_keys(hashes: Column, weights: Column, min_percent: int) -> Column:
    """Keys for a line's word hashes, such that any two lines of similarity ``min_percent`` share one.

    Counting its two ends, a line of n words has n + 1 pairs. Changing or dropping a word breaks two and
    inserting one breaks one, so a similar line lacks at most 2n (1 - similarity) of them. The lightest
    pair that both have is therefore among that many and one more. Below 50 percent every pair can
    break, and single words are used.
    """

    def key(*words: Column) -> Column:
        weight = sum(weights[word.bitwiseAND(_N_SLOTS - 1)] for word in words)
        return shiftleft(weight, 44).bitwiseOR(shiftrightunsigned(xxhash64(*words), 20))

    if min_percent >= 50:
        end = array(lit(0).cast("long"))
        width = 2
        keys = zip_with(
            concat(end, hashes), concat(hashes, end), lambda a, b: key(a, b)
        )
    else:
        width = 1
        keys = transform(hashes, lambda word: key(word))
    n_broken = (size(hashes).cast("long") * width * (100 - min_percent) / 100).cast(
        "int"
    )
    return array_distinct(F.slice(sort_array(keys), 1, n_broken + 1))


def _estimate_word_weights(hashed: DataFrame) -> Column:
    """For each slot of word hashes, about the logarithm of its frequency. Slot 0 also holds the ends of lines."""
    words = hashed.sample(_COUNTED_SHARE, seed=0).select(
        explode_outer("words").alias("word")
    )
    counts = dict(words.groupBy(col("word").bitwiseAND(_N_SLOTS - 1)).count().collect())
    counts[0] = max(counts.values(), default=1)
    weights = ",".join(
        str((counts.get(slot, 0) ** 2).bit_length()) for slot in range(_N_SLOTS)
    )
    return split(lit(weights), ",").cast("array<long>")
