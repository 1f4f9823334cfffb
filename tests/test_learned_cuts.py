"""Tests for stripping boilerplate at learned markers against a brute-force reference."""

import random

import pytest

from flyleaf.jobs.stripping import read_markers, strip_at_markers, validate_markers
from flyleaf.operators import learned_cuts
from flyleaf.operators.learned_cuts import LearnedMarkers
from flyleaf.operators.marker_search import MarkerSearchConfig
from flyleaf.settings import Archive, LengthBand
from flyleaf.sources.tables import BOOK_FILES, PASSAGES
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal
from tests.made_up import SHORT_BOOKS_ARCHIVE, make_df
from tests.test_marker_search import make_marker_search_input

TINY_BOOKS_ARCHIVE = Archive(header_window=7, footer_window=5, band=LengthBand(2, 9))
MARKERS_SCHEMA = "side string, place int, phrase string"


def reference_strip_boilerplate(raw_text, markers, archive):
    """Return the status, header marker, footer marker and body of a raw text."""
    if not brute_force.is_in_length_band(raw_text, archive):
        is_short = (
            raw_text is not None and brute_force.word_count(raw_text) < archive.band.low
        )
        return (
            "no_text" if raw_text is None else "too_short" if is_short else "too_long",
            None,
            None,
            None,
        )
    text = brute_force.normalize(raw_text)

    def find_spans(phrase):
        return [
            (offset, offset + len(phrase))
            for offset in range(len(text))
            if f" {text} ".startswith(f" {phrase} ", offset)
        ]

    header_matches = (
        (marker, b)
        for marker in markers.header
        for a, b in reversed(find_spans(marker))
        if a <= archive.header_window
    )
    footer_matches = (
        (marker, a)
        for marker in markers.footer
        for a, b in find_spans(marker)
        if len(text) - b <= archive.footer_window
    )
    (header, start), (footer, end) = next(header_matches, (None, None)), next(
        footer_matches, (None, len(text))
    )
    status = "no_header" if header is None else "ok" if start < end else "empty_body"
    return status, header, footer, text[start:end] if status == "ok" else None


@pytest.mark.parametrize(
    "learned",
    [
        LearnedMarkers(("a a", "b' é", "😀", "ab"), ("é 😀", "a a", "ab", "b'")),
        LearnedMarkers((*(f"absent {i}" for i in range(99)), "a")),
        LearnedMarkers(),
    ],
    ids=["overlapping", "a hundred", "none"],
)
def test_strip_books_matches_brute_force(spark, learned):
    rng = random.Random(1)
    vocabulary = ["a", "A,", "ab", "ba", "aba", "b'", "É", "😀"]
    texts = [
        rng.choice(["", "-"]) + " ".join(rng.choices(vocabulary, k=rng.randrange(13)))
        for _ in range(1500)
    ]
    rows = [(str(book_id), text) for book_id, text in enumerate([None, *texts])]
    expected = [
        (path, *reference_strip_boilerplate(text, learned, TINY_BOOKS_ARCHIVE))
        for path, text in rows
    ]
    assert len({row[1] for row in expected}) == (6 if learned.header else 4)
    assert_rows_equal(
        learned_cuts.strip_books(
            make_df(spark, "path string, text string", rows),
            learned,
            TINY_BOOKS_ARCHIVE,
        ),
        expected,
    )


def test_strip_books_does_not_shuffle(spark, sample_tables):
    stripped_df = learned_cuts.strip_books(
        BOOK_FILES.load(spark, sample_tables), LearnedMarkers(("ebook",), ("end of",))
    )
    assert "Exchange" not in stripped_df._jdf.queryExecution().executedPlan().toString()


def test_counts_hits_misses_and_characters_for_both_marker_sets(spark):
    def make_book(header, body, footer):
        return f"{header} {body} {footer}", len(header) + 1, len(header) + 1 + len(body)

    books = [
        make_book("é typed by", "one story", "finis é"),
        make_book("an ebook", "it was typed by a cat", "end of project quillmere"),
        make_book("nothing", "a tale", "typed by"),
    ]
    markers = LearnedMarkers(("typed by",), ("finis",))
    search_config = MarkerSearchConfig(tolerance=1)
    expected = [
        ("learned", "header", 1, 2, 0, len("it was typed by") + len("a tale"), 1),
        (
            "learned",
            "footer",
            1,
            0,
            2,
            0,
            1 + len(" end of project quillmere") + len(" typed by"),
        ),
        (
            "hand_picked",
            "header",
            0,
            1,
            2,
            len("it was typed by a cat"),
            len("é typed by ") + len("nothing "),
        ),
        (
            "hand_picked",
            "footer",
            0,
            0,
            3,
            0,
            len(" finis é") + len(" end of project quillmere") + len(" typed by"),
        ),
    ]
    assert_rows_equal(
        learned_cuts.evaluate_markers(
            make_marker_search_input(spark, books), markers, search=search_config
        ),
        expected,
    )
    assert_rows_equal(
        learned_cuts.evaluate_markers(make_marker_search_input(spark, []), markers),
        [(*row[:2], *[0] * 5) for row in expected],
    )


def test_saved_markers_exclude_holdout_and_strip_training_books(spark, tmp_path):
    def replace_header_marker(path, text):
        return text.replace(
            "Produced by",
            (
                "As we do"
                if brute_force.held_out(path, SHORT_BOOKS_ARCHIVE)
                else "Set Up By"
            ),
        )

    books = [
        (path, *metadata, replace_header_marker(path, text))
        for path, *metadata, text in made_up.make_short_books(30)[:30]
    ]
    books_df = make_df(spark, BOOK_FILES, books)
    passages_df = make_df(spark, PASSAGES, made_up.passages(random.Random(5), 120))
    comparison_df = validate_markers(
        books_df, passages_df, str(tmp_path / "run"), SHORT_BOOKS_ARCHIVE
    )
    n_held_out = sum(brute_force.held_out(row[0], SHORT_BOOKS_ARCHIVE) for row in books)
    assert n_held_out > 2
    assert_rows_equal(
        comparison_df.selectExpr("n_hits + n_misses + n_uncut"), [(n_held_out,)] * 4
    )
    top_markers_df = spark.read.json(str(tmp_path / "run" / "markers")).filter(
        "place = 1"
    )
    assert_rows_equal(
        top_markers_df.selectExpr("n_hits + n_misses + n_uncut"),
        [(len(books) - n_held_out,)] * 2,
    )

    markers = read_markers(spark, str(tmp_path / "run" / "markers"))
    assert markers.header == ("set up by",) and markers.footer
    stripped_df = strip_at_markers(
        books_df, markers, str(tmp_path / "stories"), SHORT_BOOKS_ARCHIVE
    ).drop("doc_key")
    assert_rows_equal(
        stripped_df,
        [
            (row[0], *reference_strip_boilerplate(row[3], markers, SHORT_BOOKS_ARCHIVE))
            for row in books
        ],
    )
    assert (
        spark.read.parquet(str(tmp_path / "stories" / "quarantine")).count()
        == n_held_out
    )


def test_edited_marker_list_is_sorted_and_normalized(spark):
    markers_df = make_df(
        spark,
        MARKERS_SCHEMA,
        [
            ("header", 7, "ebook"),
            ("footer", 1, "THE END."),
            ("header", 2, "Typed-Up By"),
        ],
    )
    assert LearnedMarkers.of_picks(markers_df) == LearnedMarkers(
        ("typed up by", "ebook"), ("the end",)
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("body", 1, "a")],
        [("header", 1, "***")],
        [("footer", 1, None)],
        [("header", 1, "a")] * 201,
    ],
)
def test_invalid_marker_list_raises_value_error(spark, rows):
    with pytest.raises(ValueError, match="marker"):
        LearnedMarkers.of_picks(make_df(spark, MARKERS_SCHEMA, rows))
