"""Tests for marker learning against a reference greedy search over all phrases in all books."""

import random
import re

import pytest

from flyleaf.jobs.stripping import propose_markers
from flyleaf.operators import marker_search
from flyleaf.operators.marker_search import MarkerSearchConfig, learn_markers
from flyleaf.operators.scaling import BROADCAST_SETTING
from flyleaf.operators.sections import strip_books
from flyleaf.settings import Archive, LengthBand
from flyleaf.sources.tables import BOOK_FILES, PASSAGES
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, table_to_rows
from tests.made_up import SHORT_BOOKS_ARCHIVE, make_df


def make_marker_search_input(spark, books):
    """Build the marker search input DataFrame from (text, body start, body end) tuples."""
    rows = [
        (str(book_id), text, start, len(text) - end)
        for book_id, (text, start, end) in enumerate(books)
    ]
    return make_df(
        spark, "path string, text string, chars_before bigint, chars_after bigint", rows
    )


def make_book_with_header(book_id, header):
    """Build a book with the given header and body words that occur in no other book."""
    text = f"{header} story{book_id} " + f"filler{book_id} " * 20
    return text, len(header) + 1, len(text) - 1


@pytest.mark.parametrize(("seed", "budget"), [(1, 1 << 20), (2, 1 << 20), (3, 0)])
def test_learned_markers_match_brute_force(spark, configured, seed, budget):
    rng, books = random.Random(seed), []
    # The last two words would sort in the opposite order in UTF-16.
    vocabulary = ["a", "b'", "cc", "é", "dddd", "e f", *"ghijklmnopqrstuv", "￿", "😀"]
    for _ in range(150):
        words = rng.choices(
            vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(1, 14)
        )
        text = rng.choice(["", " "]) + " ".join(words) + rng.choice(["", " "])
        start = rng.randrange(min(len(text), 14))
        books.append((text, start, max(len(text) - rng.randrange(10), start + 1)))
    archive = Archive(header_window=7, footer_window=5)
    expected = brute_force.learned_markers(books, archive, tolerance=3)
    assert len(expected) > 15
    with configured({BROADCAST_SETTING: budget}):
        assert_rows_equal(
            learn_markers(
                make_marker_search_input(spark, books),
                archive,
                MarkerSearchConfig(tolerance=3),
            ),
            expected,
        )


def test_tie_break_prefers_more_words_then_lower_code_points(spark):
    headers = ["😀", "￿", "zz top", "one two three four five"] * 2
    markers_df = learn_markers(
        make_marker_search_input(
            spark, [make_book_with_header(*args) for args in enumerate(headers)]
        )
    )
    expected_phrases = ["one two three four", "zz top", "￿", "😀"]
    assert_rows_equal(
        markers_df,
        [
            ("header", rank, phrase, 2, 0, 8 - 2 * rank)
            for rank, phrase in enumerate(expected_phrases, 1)
        ],
    )


@pytest.mark.parametrize(
    ("n_books", "n_picks"), [(10, 3), (200, 3), (201, 2), (300, 2), (301, 1), (401, 0)]
)
def test_marker_requires_min_gain_of_two_books_and_one_percent(spark, n_books, n_picks):
    headers = (
        ["four"] * 4
        + ["three"] * 3
        + ["two"] * 2
        + [f"own{i}" for i in range(n_books - 9)]
    )
    markers_df = learn_markers(
        make_marker_search_input(
            spark, [make_book_with_header(*args) for args in enumerate(headers)]
        ).coalesce(2)
    )
    assert_rows_equal(
        markers_df.select("place", "phrase"),
        list(enumerate(["four", "three", "two"], 1))[:n_picks],
    )


def test_prunes_candidates_to_frequent_boundary_phrases_and_collects_one_per_side(
    spark, monkeypatch
):
    return_values = {"_candidates": [], "_best_phrases": []}

    def make_spy(name, func):
        def wrapper(*args):
            return_values[name].append(func(*args))
            return return_values[name][-1]

        return wrapper

    for name in return_values:
        monkeypatch.setattr(
            marker_search, name, make_spy(name, getattr(marker_search, name))
        )
    books = [
        make_book_with_header(
            i, f"{'common ' * 9}{f'own{i} ' * 15}{['credits', 'thanks'][i % 2]}"
        )
        for i in range(100)
    ]
    learn_markers(make_marker_search_input(spark, books))
    assert_rows_equal(
        return_values["_candidates"][0], [("header", "credits"), ("header", "thanks")]
    )
    assert list(map(len, return_values["_best_phrases"])) == [1, 1, 0]


def test_markers_learned_from_model_boundaries_can_strip_books(spark, tmp_path):
    rng = random.Random(5)
    books = [
        (
            *metadata,
            text
            and text.replace(
                "Produced by", rng.choice(["Typed Up By", "Scanned for us by"])
            ),
        )
        for *metadata, text in made_up.make_short_books(30)
    ]
    passages = made_up.passages(rng, 120)
    model = brute_force.fit(
        (label, brute_force.tokens(text))
        for _, _, label, text in passages
        if label in (0, 1, 2)
    )
    body_spans = []
    for text in (
        brute_force.normalize(row[3])
        for row in books
        if brute_force.is_in_length_band(row[3], SHORT_BOOKS_ARCHIVE)
    ):
        start, end, _ = brute_force.best_cuts(model, brute_force.tokens(text))
        token_matches = list(re.finditer("[a-z0-9]{5,}", text))
        body_spans += (
            [(text, token_matches[start].start(), token_matches[end - 1].end())]
            if start < end
            else []
        )

    books_df = make_df(spark, BOOK_FILES, books)
    markers_df = propose_markers(
        books_df,
        make_df(spark, PASSAGES, passages),
        str(tmp_path / "markers"),
        SHORT_BOOKS_ARCHIVE,
    )
    assert_rows_equal(
        markers_df, brute_force.learned_markers(body_spans, SHORT_BOOKS_ARCHIVE)
    )
    assert_rows_equal(
        spark.read.json(str(tmp_path / "markers"), markers_df.schema),
        table_to_rows(markers_df),
    )

    header_phrases = tuple(
        row.phrase
        for row in markers_df.filter("side = 'header'").orderBy("place").collect()
    )
    learned_config = Archive(
        header_phrases=header_phrases, header_window=150, band=LengthBand(20)
    )
    assert strip_books(books_df, learned_config).filter("status = 'ok'").count() >= 25
