"""Segment books into header, body and footer using the editors' markers.

The three sections are located independently. The header ends at its highest-priority marker but the
body starts after the last one, and a bare archive name starts the footer without ending the body, so
sections may leave gaps or overlap. Segmentation works row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from flyleaf.functions import markers, sql
from flyleaf.functions.markers import (
    FooterMarker,
    HeaderMarker,
    char_offset,
    slice_bytes,
)
from flyleaf.functions.text import (
    lower_case,
    normalize,
    too_long,
    too_short,
    word_count,
)
from flyleaf.operators.scaling import filter_without_pushdown
from flyleaf.operators.tokens import key_columns
from flyleaf.settings import DEFAULT_ARCHIVE, Archive

STATUS_OK = "ok"

# SQL expressions that extract the three sections from the output of ``segment_books``.
HEADER_TEXT = slice_bytes("text", 0, "header_end")
BODY_TEXT = slice_bytes("text", "body_start", "body_end")
FOOTER_TEXT = slice_bytes("text", "footer_start", "octet_length(text)")
USABLE_BODY = f"IF(status = '{STATUS_OK}', {BODY_TEXT}, NULL)"


def locate_header(
    books: DataFrame, ranked_markers: Sequence[HeaderMarker], window_chars: int
) -> DataFrame:
    """Add ``header_marker`` and the byte offsets ``header_end`` and ``body_start`` in ``text``."""
    phrase_starts = []
    header_ends = []
    body_starts = []
    for rank, marker in enumerate(ranked_markers):
        phrase, start_col = sql.quote_literal(marker.phrase), f"_start_{rank}"
        phrase_starts.append(
            f"{markers.last_phrase_start('_head', '_limit', marker.phrase)} AS {start_col}"
        )
        match = markers.last_match("_head", start_col, marker)
        if marker.starts_body:
            body_starts.append(match)
        if marker.opening_only:
            header_ends.append(
                (
                    phrase,
                    f"IF(startswith(text, {phrase}), octet_length({phrase}), NULL)",
                )
            )
        elif marker.ends_header:
            header_ends.append((phrase, f"{match}.stop"))

    max_marker_bytes = 4 * max(marker.length for marker in ranked_markers)
    marker_cases = " ".join(
        f"WHEN {end} IS NOT NULL THEN {phrase}" for phrase, end in header_ends
    )
    return (
        books.selectExpr("*", f"octet_length(left(text, {window_chars + 1})) AS _limit")
        .selectExpr(
            "*", f"substring(binary(text), 1, _limit + {max_marker_bytes}) AS _head"
        )
        .selectExpr("*", *phrase_starts)
        .selectExpr(
            *books.columns,
            f"CASE {marker_cases} END AS header_marker",
            f"coalesce({', '.join(end for _, end in header_ends)}) AS header_end",
            f"{sql.greatest(body_starts)}.stop AS body_start",
        )
    )


def locate_footer(
    books: DataFrame, footer_markers: Sequence[FooterMarker], body_start: str = "0"
) -> DataFrame:
    """Add ``footer_marker`` and the byte offsets ``footer_start`` and ``body_end`` in ``text``.

    If a book has no marker, its footer is its last character. The search for the end of the body
    starts at ``body_start``, while the search for the footer covers the whole text.
    """
    text_size = "octet_length(text)"
    tail_size = "octet_length(_tail)"
    body_tail = slice_bytes(
        "_tail", f"greatest({tail_size} - {text_size} + {body_start}, 0)", tail_size
    )
    trailing_bytes = sql.greatest(
        markers.bytes_from_marker(body_tail, marker)
        for marker in footer_markers
        if marker.ends_body
    )

    marker_by_col = {f"_found_{i}": marker for i, marker in enumerate(footer_markers)}
    footer_size = sql.greatest([*marker_by_col, "octet_length(right(_tail, 1))"])
    marker_cases = " ".join(
        f"WHEN {name} THEN '{marker.kind}'" for name, marker in marker_by_col.items()
    )
    return (
        books.selectExpr(
            "*",
            f"{markers.tail('text', max(marker.reach for marker in footer_markers))} AS _tail",
        )
        .selectExpr(
            "*",
            *(
                f"{markers.bytes_from_marker('_tail', marker_by_col[name])} AS {name}"
                for name in marker_by_col
            ),
        )
        .selectExpr("*", f"IF({text_size} > 0, {footer_size}, NULL) AS _footer_size")
        .selectExpr(
            *books.columns,
            f"IF({text_size} > 0, CASE _footer_size {marker_cases} ELSE 'none' END, NULL) AS footer_marker",
            f"{text_size} - _footer_size AS footer_start",
            f"{text_size} - {trailing_bytes} AS body_end",
        )
    )


def _with_normalized_text(books: DataFrame) -> DataFrame:
    return books.withColumn("text", normalize(col("text")))


def _with_lowercase_text(books: DataFrame) -> DataFrame:
    return books.withColumn("text", lower_case("text"))


def _with_header_offsets(books: DataFrame, archive: Archive) -> DataFrame:
    return locate_header(books, markers.header_markers(archive), archive.header_window)


def _char_offset_exprs(*offset_cols: str) -> list[str]:
    return [
        f"IF(text != '', {char_offset('text', name)}, NULL) AS {name}"
        for name in offset_cols
    ]


def extract_headers(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return ``(path, marker, header)``: the normalised text up to and including the highest-priority marker."""
    located = _with_header_offsets(_with_normalized_text(books), archive)
    return located.selectExpr(
        "path", "header_marker AS marker", f"{HEADER_TEXT} AS header"
    )


def drop_headers(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return ``(path, body_start, rest)``: the normalised text after the last header marker."""
    remaining_text = slice_bytes("text", "body_start", "octet_length(text)")
    located = _with_header_offsets(_with_normalized_text(books), archive)
    return located.selectExpr(
        "path", *_char_offset_exprs("body_start"), f"{remaining_text} AS rest"
    )


def extract_footers(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return ``(path, marker, footer)``: the normalised text starting at the first marker near its end."""
    located = locate_footer(
        _with_normalized_text(books), markers.footer_markers(archive)
    )
    return located.selectExpr(
        "path", "footer_marker AS marker", f"{FOOTER_TEXT} AS footer"
    )


def drop_footers(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return ``(path, cut_chars, kept)``: the normalised text up to the closing marker."""
    kept_text = slice_bytes("text", 0, "body_end")
    dropped_text = slice_bytes("text", "body_end", "octet_length(text)")
    located = locate_footer(
        _with_normalized_text(books), markers.footer_markers(archive)
    )
    return located.selectExpr(
        "path", f"bigint(length({dropped_text})) AS cut_chars", f"{kept_text} AS kept"
    )


def find_section_markers(
    books: DataFrame, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Return ``(path, section, marker)`` for each book's header and footer; ``marker`` is null if none matches."""
    located = locate_footer(
        _with_header_offsets(_with_normalized_text(books), archive),
        markers.footer_markers(archive),
    )
    unpivot_expr = "stack(2, 'header', header_marker, 'footer', nullif(footer_marker, 'none')) AS (section, marker)"
    return located.selectExpr("path", unpivot_expr)


def punctuated_header_cuts(
    books: DataFrame, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Return ``(path, header_end, body_start)`` as character offsets in the lowercased, otherwise raw text."""
    ranked_markers = markers.punctuated_header_markers(archive)
    located = locate_header(
        _with_lowercase_text(books), ranked_markers, archive.header_window
    )
    return located.selectExpr("path", *_char_offset_exprs("header_end", "body_start"))


def punctuated_footer_cuts(
    books: DataFrame, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Return ``(path, body_end, footer_start)`` as character offsets in the lowercased, otherwise raw text."""
    located = locate_footer(
        _with_lowercase_text(books), markers.punctuated_footer_markers(archive)
    )
    return located.selectExpr("path", *_char_offset_exprs("body_end", "footer_start"))


def validate_and_normalize_books(
    books: DataFrame, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Normalise ``text`` for books of valid length. Rejected books get a null text and the reason in ``status``."""
    text = col("text")
    rejection_reason = (
        when(text.isNull(), "no_text")
        .when(too_short(text, archive.band), "too_short")
        .when(too_long(text, archive.band), "too_long")
    )
    return books.withColumn("status", rejection_reason).withColumn(
        "text", when(col("status").isNull(), normalize(text))
    )


def locate_sections(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Apply ``locate_header`` and ``locate_footer`` with the archive's markers. Expects a normalised ``text``."""
    return locate_footer(
        _with_header_offsets(books, archive),
        markers.footer_markers(archive),
        "body_start",
    )


def with_final_status(located: DataFrame, header_end: str = "header_end") -> DataFrame:
    """Derive ``status`` from the section offsets for books that passed ``validate_and_normalize_books``."""
    marker_status = expr(
        f"CASE WHEN {header_end} IS NULL THEN 'no_header'"
        f" WHEN body_end <= body_start THEN 'empty_body' ELSE '{STATUS_OK}' END"
    )
    return located.withColumn("status", coalesce("status", marker_status))


def segment_books(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Assign a ``status`` to every raw book and locate the sections in its normalised ``text``.

    The status is the first that applies of ``no_text``, ``too_short``, ``too_long``, ``no_header``
    and ``empty_body``, otherwise ``ok``, so one bad file never fails a job. Books outside the
    allowed length range are not normalised and are returned with a null text.
    """
    return with_final_status(
        locate_sections(validate_and_normalize_books(books, archive), archive)
    )


def strip_books(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Replace each book's raw ``text`` with its ``status`` and ``body``."""
    return segment_books(books, archive).selectExpr(
        *key_columns(books), "status", f"{USABLE_BODY} AS body"
    )


def explode_sections(
    located: DataFrame, *columns: str, keep_rejected: bool = False
) -> DataFrame:
    """Explode the output of ``segment_books`` into three ``(*columns, label, text)`` rows per usable book.

    With ``keep_rejected``, each rejected book produces one row with a null label and text.
    """
    section_texts = expr(
        f"IF(status = '{STATUS_OK}', array({HEADER_TEXT}, {BODY_TEXT}, {FOOTER_TEXT}), NULL)"
    )
    explode_fn = posexplode_outer if keep_rejected else posexplode
    return located.select(*columns, explode_fn(section_texts).alias("label", "text"))


def label_sections(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Split each usable raw book into three section rows, with ``label`` and ``text``."""
    return explode_sections(segment_books(books, archive), *key_columns(books))


def get_usable_books(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return the rows of ``segment_books`` that have all three sections."""
    return filter_without_pushdown(
        segment_books(books, archive), col("status") == STATUS_OK
    )


def section_coverage(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return the section, gap and overlap sizes of each usable book, in characters.

    The header never extends into the body, so only the footer can overlap another section.
    """
    offsets = get_usable_books(books, archive).selectExpr(
        "path",
        "bigint(length(text)) AS n_chars",
        *_char_offset_exprs("header_end", "body_start", "body_end", "footer_start"),
    )
    sizes = offsets.selectExpr(
        "path",
        "n_chars",
        "header_end AS header_chars",
        "body_end - body_start AS body_chars",
        "n_chars - footer_start AS footer_chars",
        "greatest(header_end - footer_start, 0)"
        " + greatest(body_end - greatest(body_start, footer_start), 0) AS overlap_chars",
    )
    gap_expr = "n_chars - header_chars - body_chars - footer_chars + overlap_chars AS gap_chars"
    return sizes.selectExpr(*sizes.columns[:-1], gap_expr, "overlap_chars")


def marker_usage(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Return the usable book count and boilerplate length statistics per header and footer marker pair."""
    sizes = get_usable_books(books, archive).selectExpr(
        "header_marker",
        "footer_marker",
        f"bigint(length({HEADER_TEXT})) AS header_chars",
        f"bigint(length({FOOTER_TEXT})) AS footer_chars",
    )
    return sizes.groupBy("header_marker", "footer_marker").agg(
        count("*").alias("n_files"),
        avg("header_chars").alias("mean_header_chars"),
        F.max("header_chars").alias("max_header_chars"),
        avg("footer_chars").alias("mean_footer_chars"),
    )


def summarize_shelf_yield(
    books: DataFrame, archive: Archive = DEFAULT_ARCHIVE
) -> DataFrame:
    """Return the file count, share of the shelf's files, word count and total body length per shelf and status."""
    with_word_counts = books.select(
        "shelf", "text", word_count(col("text")).alias("n_words")
    )
    totals = (
        strip_books(with_word_counts, archive)
        .groupBy("shelf", "status")
        .agg(
            count("*").alias("n_files"),
            F.sum(zeroifnull("n_words")).alias("n_words"),
            F.sum(zeroifnull(length("body"))).alias("body_chars"),
        )
    )
    # Window partitions are small: after aggregation, a shelf has at most one row per status.
    file_share = col("n_files") / F.sum("n_files").over(Window.partitionBy("shelf"))
    return totals.select(
        "shelf",
        "status",
        "n_files",
        file_share.alias("file_share"),
        "n_words",
        "body_chars",
    )
