"""Segment books at learned markers, and evaluate those markers against the hand-picked ones.

Matching uses the same rule as marker learning: at each end of a book, the highest-ranked phrase that
matches on word boundaries sets the cut point. Segmentation is row-wise, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flyleaf.functions import markers, sql
from flyleaf.functions.text import normalize_phrase
from flyleaf.operators import sections
from flyleaf.operators.marker_search import MarkerSearchConfig
from flyleaf.operators.tokens import key_columns
from flyleaf.settings import DEFAULT_ARCHIVE, Archive

# Each selected marker covers at least 1% of the books, so a search returns at most 100 per side.
_MAX_MARKERS = 200


@dataclass(frozen=True)
class LearnedMarkers:
    """Normalized phrases that mark the end of a header or the start of a footer, highest-ranked first."""

    header: tuple[str, ...] = ()
    footer: tuple[str, ...] = ()

    @classmethod
    def of_picks(cls, markers_df: DataFrame) -> LearnedMarkers:
        """Build from the ``side``, ``place`` and ``phrase`` output of ``learn_markers``, which may be hand-edited."""
        rows = (
            markers_df.select("side", "place", "phrase")
            .orderBy("place", "phrase")
            .take(_MAX_MARKERS + 1)
        )
        if len(rows) > _MAX_MARKERS:
            raise ValueError(f"a list of markers has at most {_MAX_MARKERS} rows")
        phrases = {"header": (), "footer": ()}
        for side, _, phrase in rows:
            if side not in phrases or not (
                normalized := normalize_phrase(phrase or "")
            ):
                raise ValueError(
                    f"{phrase!r} on side {side!r} is no marker of a header or footer"
                )
            phrases[side] += (normalized,)
        return cls(**phrases)


def locate_body(
    books: DataFrame, learned: LearnedMarkers, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Add the two matched markers and the byte offsets ``body_start`` and ``body_end`` into the normalized ``text``.

    Without a header marker the start is null, and without a footer marker the body runs to the end.
    """
    with_header = _with_marker_match(
        books, "_header", learned.header, archive.header_window, backwards=False
    )
    return _with_marker_match(
        with_header, "_footer", learned.footer, archive.footer_window, backwards=True
    ).selectExpr(
        "* EXCEPT (_header, _footer)",
        "_header.marker AS header_marker",
        "_footer.marker AS footer_marker",
        "_header.n_bytes AS body_start",
        "octet_length(text) - zeroifnull(_footer.n_bytes) AS body_end",
    )


def strip_books(
    books: DataFrame, learned: LearnedMarkers, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Replace each raw ``text`` with its ``status`` (as in ``sections.segment_books``), two markers and ``body``."""
    located = locate_body(
        sections.validate_and_normalize_books(books, archive), learned, archive
    )
    return sections.with_final_status(located, header_end="body_start").selectExpr(
        *key_columns(books),
        "status",
        "header_marker",
        "footer_marker",
        f"{sections.USABLE_BODY} AS body",
    )


def evaluate_markers(
    margins: DataFrame,
    learned: LearnedMarkers,
    archive: Archive = DEFAULT_ARCHIVE,
    search: MarkerSearchConfig = MarkerSearchConfig(),
) -> DataFrame:
    """Evaluate the ``learned`` and ``hand_picked`` marker sets against the output of ``boundaries.body_margins``.

    Always returns four rows, one per ``markers`` and ``side``. Each book is a hit, a miss or uncut, as in the
    marker search. ``story_lost`` counts the body characters removed, and ``boilerplate_kept`` the boilerplate
    characters retained, which for an uncut book is all of them.
    """

    def with_cut_lengths(
        located: DataFrame, prefix: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        footer_text = markers.slice_bytes("text", "body_end", "octet_length(text)")
        header_chars = markers.char_offset("text", "body_start")
        footer_chars = f"nullif(bigint(length({footer_text})), 0)"
        return located.selectExpr(
            *keep_cols,
            f"{header_chars} AS {prefix}_header",
            f"{footer_chars} AS {prefix}_footer",
        )

    learned_cuts = with_cut_lengths(
        locate_body(margins, learned, archive), "learned", margins.columns
    )
    all_cuts = with_cut_lengths(
        sections.locate_sections(learned_cuts, archive),
        "hand_picked",
        learned_cuts.columns,
    )

    def build_metrics_expr(marker_set: str, side: str, margin_col: str) -> str:
        cut_error = f"{marker_set}_{side} - {margin_col}"
        return f"""struct(
            '{marker_set}' AS markers, '{side}' AS side,
            count_if(abs({cut_error}) <= {search.tolerance}) AS n_hits,
            count_if(abs({cut_error}) > {search.tolerance}) AS n_misses,
            count_if({marker_set}_{side} IS NULL) AS n_uncut,
            zeroifnull(sum(least(greatest({cut_error}, 0), body_chars))) AS story_lost,
            zeroifnull(sum(greatest({margin_col} - zeroifnull({marker_set}_{side}), 0))) AS boilerplate_kept)"""

    margin_cols = {"header": "chars_before", "footer": "chars_after"}
    metric_exprs = [
        build_metrics_expr(marker_set, *side_and_col)
        for marker_set in ("learned", "hand_picked")
        for side_and_col in margin_cols.items()
    ]
    with_body_chars = all_cuts.selectExpr(
        "* EXCEPT (text)", "length(text) - chars_before - chars_after AS body_chars"
    )
    return with_body_chars.selectExpr(
        f"array({', '.join(metric_exprs)}) AS tallies"
    ).selectExpr("inline(tallies)")


def _with_marker_match(
    books: DataFrame,
    output_col: str,
    phrases: Sequence[str],
    window: int,
    backwards: bool,
) -> DataFrame:
    """Add a struct with the highest-ranked ``marker`` matching at one end of ``text`` and the ``n_bytes`` to strip."""
    search_length = window + max(map(len, phrases), default=0) + 1
    search_text = (
        f"reverse({markers.tail('text', search_length)})"
        if backwards
        else f"left(text, {search_length})"
    )

    def build_match_expr(phrase: str) -> str:
        # The space prepended to the search text offsets the one prepended to the phrase.
        start = markers.last_phrase_start(
            "_edge", "_limit", f" {phrase[::-1] if backwards else phrase} "
        )
        fields = f"{sql.quote_literal(phrase)} AS marker, {start} + {len(phrase.encode())} AS n_bytes"
        return f"IF({start} >= 0, struct({fields}), NULL)"

    match_exprs = ", ".join(
        [
            *map(build_match_expr, phrases),
            "CAST(NULL AS struct<marker string, n_bytes int>)",
        ]
    )
    return (
        books.selectExpr("*", f"' ' || {search_text} || ' ' AS _edge")
        .selectExpr("*", f"octet_length(left(_edge, {window + 1})) AS _limit")
        .selectExpr(
            "* EXCEPT (_edge, _limit)", f"coalesce({match_exprs}) AS {output_col}"
        )
    )
