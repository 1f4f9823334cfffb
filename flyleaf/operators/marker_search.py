"""Learn the marker phrases that end headers and start footers, using a greedy set cover of the books.

Each phrase is applied as a marker, and scored by how close its cut is to the body boundary that the
word model predicts. Footers are searched as headers of the reversed text.

Almost all phrases in a corpus are rare and are never shuffled. To be selected, a phrase must occur
near the body boundary in a fixed fraction of the books, so a first pass over only those positions
yields a candidate set whose size does not grow with the corpus. A second pass finds where the
candidates cut each book, and the greedy iterations read only that narrow table.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    split,
)

from flyleaf.operators.scaling import broadcast_if_small, materialize, temporary_table
from flyleaf.settings import DEFAULT_ARCHIVE, Archive, require_positive

_SIDES = ("header", "footer")
_COUNT_COLUMNS = ("n_hits", "n_misses", "n_uncut")
_SELECTED_MARKERS_SCHEMA = pa.schema(
    [
        ("side", pa.string()),
        ("place", pa.int32()),
        ("phrase", pa.string()),
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
    ]
)


@dataclass(frozen=True)
class MarkerSearchConfig:
    """Thresholds for selecting marker phrases.

    A phrase has up to ``max_words`` whole words. Its cut is a hit if it is within ``tolerance``
    characters of the body boundary, and a miss otherwise. A phrase is eligible if its hits exceed
    its misses by at least ``min_gain`` and by at least ``min_percent`` percent of all books.
    """

    max_words: int = 4
    tolerance: int = 50
    min_gain: int = 2
    min_percent: int = 1

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_positive(name, value)


def learn_markers(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    search: MarkerSearchConfig = MarkerSearchConfig(),
) -> DataFrame:
    """Select and rank marker phrases from the output of ``boundaries.body_margins``.

    A header phrase cuts after its last occurrence that starts within the archive's header window. A footer
    phrase cuts before its first occurrence that ends within the footer window. For each ``side``, every
    iteration selects the ``phrase`` with the highest ``n_hits - n_misses`` among the books that no earlier
    marker cuts, and records its rank in ``place``. Ties are broken by most words, then by code point order.
    ``n_uncut`` is the number of books remaining after each selection.
    """
    with temporary_table(_extract_edge_texts(books, archive, search)) as edges:
        n_books = edges.count() // len(_SIDES)
        min_gain = max(search.min_gain, -(-n_books * search.min_percent // 100))
        uncut = materialize(
            _find_candidate_cuts(
                edges, materialize(_candidates(edges, search, min_gain)), search
            )
        )

    selected = []
    n_uncut = dict.fromkeys(_SIDES, n_books)
    n_materialized = len(_SIDES) * n_books
    rank = 0
    while best_markers := _best_phrases(uncut, min_gain):
        rank, is_remaining = rank + 1, lit(False)
        for marker in best_markers:
            n_uncut[marker.side] -= marker.n_hits + marker.n_misses
            selected.append(
                marker.asDict() | {"place": rank, "n_uncut": n_uncut[marker.side]}
            )
            is_remaining |= (col("side") == marker.side) & ~array_contains(
                "cuts.phrase", marker.phrase
            )
        uncut = uncut.filter(is_remaining)
        n_remaining = sum(n_uncut[marker.side] for marker in best_markers)
        # Materialize whenever the row count halves, so an iteration's cost stays proportional to the remaining books.
        if 2 * n_remaining <= n_materialized:
            uncut = materialize(uncut)
            n_materialized = n_remaining
    return books.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SELECTED_MARKERS_SCHEMA)
    )


def _extract_edge_texts(
    books: DataFrame, archive: Archive, search: MarkerSearchConfig
) -> DataFrame:
    """Return each book's leading and reversed trailing ``text``, with the search bounds as word indices.

    A phrase is considered if it starts at or before word ``last_start``, and is a hit if it ends between
    ``near_from`` and ``near_to``.
    """

    def count_spaces_expr(n_chars: str) -> str:
        prefix = f"left(text || ' ', {n_chars})"
        return f"octet_length({prefix}) - octet_length(replace({prefix}, ' '))"

    header = f"'header', text, chars_before, {archive.header_window}"
    footer = f"'footer', reverse(text), chars_after, {archive.footer_window}"
    sides = books.selectExpr(
        "path", f"stack(2, {header}, {footer}) AS (side, text, margin, reach)"
    )
    with_bounds = sides.selectExpr(
        "* EXCEPT (margin, reach)",
        f"{count_spaces_expr('reach')} AS last_start",
        f"{count_spaces_expr(f'margin - {search.tolerance}')} AS near_from",
        f"{count_spaces_expr(f'margin + {search.tolerance + 1}')} - 1 AS near_to",
    )
    return with_bounds.withColumn(
        "text", expr(f"substring_index(text, ' ', last_start + {search.max_words})")
    )


def _find_phrase_occurrences(
    edges: DataFrame, search: MarkerSearchConfig, low: str, high: str
) -> DataFrame:
    """Return each in-window ``phrase`` that starts between words ``low`` and ``high``, with its last word's index."""
    return (
        edges.withColumn("words", split("text", " "))
        .selectExpr(
            "*", f"greatest({low}, 0) AS low", f"least({high}, last_start) AS high"
        )
        .selectExpr("*", "explode(IF(low <= high, sequence(low, high), NULL)) AS start")
        .selectExpr(
            "*", f"explode(sequence(start, start + {search.max_words - 1})) AS stop"
        )
        .filter("get(words, start) != '' AND get(words, stop) != ''")
        .selectExpr(
            "path",
            "side",
            "array_join(slice(words, start + 1, stop - start + 1), ' ') AS phrase",
            "stop",
            "stop BETWEEN near_from AND near_to AS is_near",
        )
    )


def _candidates(
    edges: DataFrame, search: MarkerSearchConfig, min_gain: int
) -> DataFrame:
    """Return the phrases that end near the body boundary in at least ``min_gain`` books."""
    near_boundary = _find_phrase_occurrences(
        edges, search, f"near_from - {search.max_words}", "near_to"
    ).filter("is_near")
    counts = near_boundary.groupBy("side", "phrase").agg(
        count_distinct("path").alias("n_books")
    )
    return counts.filter(col("n_books") >= min_gain).drop("n_books")


def _find_candidate_cuts(
    edges: DataFrame, candidates: DataFrame, search: MarkerSearchConfig
) -> DataFrame:
    """Collect ``cuts`` per book and side: each matching candidate, in reading order, and whether it is a hit."""
    matches = _find_phrase_occurrences(edges, search, "0", "last_start").join(
        broadcast_if_small(candidates), ["side", "phrase"]
    )
    innermost = matches.groupBy("path", "side", "phrase").agg(
        max_by("is_near", "stop").alias("is_hit")
    )
    cut_expr = "struct(IF(side = 'footer', reverse(phrase), phrase) AS phrase, is_hit)"
    return (
        innermost.groupBy("path", "side")
        .agg(expr(f"collect_list({cut_expr}) AS cuts"))
        .drop("path")
    )


def _best_phrases(uncut: DataFrame, min_gain: int) -> list[Row]:
    """Return the best eligible phrase for each side, if any. Only these rows are collected to the driver."""
    grouped = uncut.select("side", inline("cuts")).groupBy("side", "phrase")
    scored = grouped.agg(
        count_if("is_hit").alias("n_hits"), count_if(~col("is_hit")).alias("n_misses")
    )
    sort_key = "struct(n_misses - n_hits, -size(split(phrase, ' ')), phrase)"
    best = expr(f"min_by(struct(side, phrase, n_hits, n_misses), {sort_key}) AS best")
    return (
        scored.filter(f"n_hits - n_misses >= {min_gain}")
        .groupBy("side")
        .agg(best)
        .select("best.*")
        .collect()
    )
