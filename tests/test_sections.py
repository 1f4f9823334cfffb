"""Tests for marker-based section splitting, using hand-written cases and a brute-force reference."""

import random

import pytest

from flyleaf.operators import sections
from flyleaf.settings import Archive, LengthBand
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.made_up import PREFIX, SHORT_BOOKS_ARCHIVE, make_df, make_short_books

SMALL_WINDOW_ARCHIVE = Archive(
    header_window=30, footer_window=20, notice_window=28, band=LengthBand(0, 1000)
)

# Synthetic marker fragments and noise, randomly concatenated to generate fuzzed books.
TEXT_FRAGMENTS = [
    "Project Quillmere",
    "project quillmere ",
    "End",
    "legend of ",
    "eBook",
    "etext file",
    "Online Distributed Proofreading Team",
    "distributed proofreaders",
    "Produced\r\nby",
    "*** START ",
    " ***",
    "*",
    "*END THE SMALL PRINT ",
    "for public domain",
    "*ver.1*end*",
    "*end*",
    ".txt",
    ".zip",
    "This file should be named ",
    "*** start of project quillmere ebook ***",
    "end of project quillmere",
    "*end the small print etext*ver*end*",
    "this file should be named x.txt",
    " ",
    " ",
    "x",
    "é",
    "😀😀",
    "\n",
    "\x85",
    "İ",
    "story",
    "...",
    "жжжжж",
]


def books(spark, texts):
    return make_df(
        spark,
        "path string, text string",
        [(str(i), text) for i, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def garbled():
    rng = random.Random(11)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 14)))
        for _ in range(4000)
    ]


def test_label_sections_on_known_examples(spark):
    cases = {
        "Produced by Ann. Story here. End of the Project Quillmere": [
            "produced by",
            " ann story here ",
            "end of the project quillmere",
        ],
        "Produced by Ann; an eBook. Story here.": ["produced by", " story here ", " "],
        "Project Quillmere's Etext. Story here.": [
            "project quillmere",
            " story here ",
            "project quillmere's etext story here ",
        ],
        "An eBook. Her notebook was lost.": [
            "an ebook her notebook",
            " was lost ",
            " ",
        ],
        "An eBook. A rather long story sits here. Project Quillmere license.": [
            "an ebook",
            " a rather long story sits here project quillmere license ",
            "project quillmere license ",
        ],
        "A Project Quillmere story.": [],
        "An eBook": [],
    }
    expected = [
        (str(i), *section)
        for i, book_sections in enumerate(cases.values())
        for section in enumerate(book_sections)
    ]
    assert_rows_equal(
        sections.label_sections(books(spark, cases), SMALL_WINDOW_ARCHIVE), expected
    )


def test_strip_books_reports_rejection_reasons(spark):
    rows = [
        (path.removeprefix(PREFIX), text) for path, _, _, text in make_short_books(0)
    ]
    stripped_df = sections.strip_books(
        make_df(spark, "path string, text string", rows), SHORT_BOOKS_ARCHIVE
    )
    assert_rows_equal(stripped_df, [(reason, reason, None) for reason, _ in rows])


def test_label_sections_matches_brute_force(spark, garbled):
    expected = [
        (str(i), *section)
        for i, text in enumerate(garbled)
        for section in enumerate(brute_force.split_sections(text, SMALL_WINDOW_ARCHIVE))
    ]
    assert len(expected) > 3000
    assert_rows_equal(
        sections.label_sections(books(spark, garbled), SMALL_WINDOW_ARCHIVE), expected
    )


def test_punctuated_cuts_match_brute_force(spark, garbled):
    for operator, reference_fn in [
        (sections.punctuated_header_cuts, brute_force.header_cuts),
        (sections.punctuated_footer_cuts, brute_force.footer_cuts),
    ]:
        expected = [
            (str(i), *reference_fn(text.lower(), SMALL_WINDOW_ARCHIVE, punctuated=True))
            for i, text in enumerate(garbled)
        ]
        assert_rows_equal(
            operator(books(spark, garbled), SMALL_WINDOW_ARCHIVE), expected
        )


@pytest.mark.parametrize("filler", ["xx", "éx", "😀x", "😀😀"])
def test_default_search_windows_are_measured_in_code_points(spark, filler):
    banner = "*** start project quillmere x***"
    header_texts = [
        filler * 20_000 + padding + marker
        for marker in ("ebook", banner)
        for padding in ("", "x")
    ]
    expected = [
        ("0", 40_005, 40_005),
        ("1", None, None),
        ("2", 40_032, 40_032),
        ("3", None, None),
    ]
    assert_rows_equal(
        sections.punctuated_header_cuts(books(spark, header_texts)), expected
    )

    footer_texts = [
        filler * 50_000 + "end project quillmere" + filler * 10_000 + padding
        for padding in ("", "x")
    ]
    assert_rows_equal(
        sections.drop_footers(books(spark, footer_texts)).drop("kept"),
        [("0", 20_021), ("1", 0)],
    )


def test_custom_archive_config_overrides_markers(spark):
    archive = Archive(
        name="bücherei (nord)", header_phrases=("typed by",), header_window=5
    )
    book_df = books(spark, ["Typed by X. Story. End of Bücherei (Nord)."])
    assert_rows_equal(sections.punctuated_header_cuts(book_df, archive), [("0", 8, 8)])
    assert_rows_equal(
        sections.punctuated_footer_cuts(book_df, archive), [("0", 19, 19)]
    )


def test_markers_with_uppercase_and_punctuation_match_normalized_text(spark):
    archive = Archive(name="Open-Shelf Library", header_phrases=("E-Book:",))
    book_df = books(spark, ["An e-book: Story. End of the Open-Shelf Library"])
    assert_rows_equal(
        sections.extract_headers(book_df, archive), [("0", "e book", "an e book")]
    )
    assert_rows_equal(
        sections.extract_footers(book_df, archive),
        [("0", "closing", "end of the open shelf library")],
    )
    with pytest.raises(ValueError, match="nothing is left"):
        sections.extract_headers(book_df, Archive(header_phrases=("***",)))
