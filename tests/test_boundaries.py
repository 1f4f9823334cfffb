"""Tests for model-based boundary detection, checked against an exhaustive search in exact arithmetic."""

import random
import re

import numpy as np
import pytest

from flyleaf.jobs.stripping import strip_with_model
from flyleaf.operators import boundaries, cut_search
from flyleaf.operators.boundaries import marker_errors, refine_boundaries
from flyleaf.operators.scaling import BROADCAST_SETTING
from flyleaf.operators.training import fit
from flyleaf.plans import book_models
from flyleaf.sources.tables import BOOK_FILES, PASSAGES
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, table_to_rows
from tests.made_up import SHORT_BOOKS_ARCHIVE, make_df


@pytest.fixture(scope="module")
def books():
    edge_cases = [
        "a " * 30,
        "unseen " * 30,
        "refund " * 30,
        "volunteers " * 15 + "refund " * 15,
    ]
    return made_up.make_short_books(8) + [
        (f"odd{i}", None, made_up.START_TIME, text) for i, text in enumerate(edge_cases)
    ]


def filter_books_in_band(books):
    return {
        path: text
        for path, _, _, text in books
        if brute_force.is_in_length_band(text, SHORT_BOOKS_ARCHIVE)
    }


def test_search_tie_breaking_matches_exact_arithmetic():
    rng = random.Random(4)
    for _ in range(1500):
        model = brute_force.fit(
            (label, rng.choices("abcd", k=rng.choice([0, 6, 12]))) for label in range(3)
        )
        tokens = rng.choices("abcde", k=rng.randrange(9))
        likelihoods = [
            [float(brute_force.likelihood(counts, [token])) for token in tokens]
            for counts in model
        ]
        assert (
            cut_search.find_best_boundaries(np.log(likelihoods))
            == brute_force.best_cuts(model, tokens)[:2]
        )


@pytest.mark.parametrize("budget", [1 << 20, 1000])
def test_model_boundaries(spark, configured, tmp_path, books, budget):
    passages = made_up.passages(random.Random(1), 80)
    model = brute_force.fit(
        (c, brute_force.tokens(text)) for _, _, c, text in passages if c in (0, 1, 2)
    )
    expected = []
    for path, raw_text in filter_books_in_band(books).items():
        text = brute_force.normalize(raw_text)
        matches = list(re.finditer("[a-z0-9]{5,}", text))
        start, end, loglik = brute_force.best_cuts(model, brute_force.tokens(text))
        body = (
            text[matches[start].start() : matches[end - 1].end()] if start < end else ""
        )
        expected.append((path, len(matches), start, end, loglik, body))

    tables = make_df(spark, BOOK_FILES, books), make_df(spark, PASSAGES, passages)
    with configured({BROADCAST_SETTING: budget}):
        assert_rows_equal(
            strip_with_model(*tables, str(tmp_path / "bodies"), SHORT_BOOKS_ARCHIVE),
            expected,
        )


def test_marker_errors_match_hand_computed_values(spark, empty_tables):
    examples = ["licence ebook", "whale pretext", "project quillmere refund"]
    model = fit(make_df(spark, "label int, text string", list(enumerate(examples))))
    story = "whale " * 30
    footer = "End of Project Quillmere refund"
    texts = {
        "clean": f"licence eBook {story}{footer}",
        "misled": f"licence eBook whale whale pretext {story}{footer}",
        "early and open": f"eBook licence licence {story}refund",
        "unmarked": f"licence {story}refund",
        "short": "eBook whale",
        "null": None,
    }
    expected = [
        ("clean", "ok", 35, 0, 0),
        ("misled", "ok", 38, 3, 0),
        ("early and open", "ok", 34, 0, 3),
        ("unmarked", "no_header", 32, 30, 0),
    ]
    books_df = make_df(spark, "path string, text string", list(texts.items()))
    assert_rows_equal(marker_errors(books_df, model, SHORT_BOOKS_ARCHIVE), expected)
    assert_rows_equal(book_models.marker_errors(spark, empty_tables), [])


def make_ambiguous_books(n_books):
    """Generate books whose sections use the same words at different frequencies, so boundaries shift between passes."""
    rng = random.Random(2)
    words = made_up.HEADER_WORDS

    def sample_text(weights, length):
        return " ".join(rng.choices(words, weights, k=length))

    legal_weights = [5, 4, 3, 2, 1, 1]
    story_weights = [1, 1, 2, 3, 4, 5]
    texts = [
        (
            f"{sample_text(legal_weights, 8)} ebook {sample_text(legal_weights, 9)} {sample_text(story_weights, 30)} end of project quillmere {sample_text(story_weights, 6)}"
            if i < 3
            else f"{sample_text(legal_weights, 12)} {sample_text(story_weights, 25)} {sample_text(None, 12)}"
        )
        for i in range(n_books)
    ]
    return [
        (f"blurred{i}", None, made_up.START_TIME, text) for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("blurred", "max_passes"), [(False, 5), (True, 2), (True, 5)])
def test_refine_boundaries(spark, books, blurred, max_passes):
    books = make_ambiguous_books(20) if blurred else books
    texts = filter_books_in_band(books)
    tokens_by_path = {path: brute_force.tokens(text) for path, text in texts.items()}
    book_sections = [
        map(brute_force.tokens, brute_force.split_sections(text, SHORT_BOOKS_ARCHIVE))
        for text in texts.values()
    ]
    bounds, last_changed_pass = {}, {}
    for pass_number in range(1, max_passes + 1):
        model = brute_force.fit(
            example for sections in book_sections for example in enumerate(sections)
        )
        new_bounds = {
            path: brute_force.best_cuts(model, tokens)[:2]
            for path, tokens in tokens_by_path.items()
        }
        last_changed_pass |= {
            path: pass_number
            for path in new_bounds
            if new_bounds[path] != bounds.get(path)
        }
        bounds = new_bounds
        book_sections = [
            (tokens[:i], tokens[i:j], tokens[j:])
            for tokens, (i, j) in zip(tokens_by_path.values(), bounds.values())
        ]

    assert max(last_changed_pass.values()) == (max_passes if blurred else 1)
    refined = refine_boundaries(
        make_df(spark, BOOK_FILES, books), SHORT_BOOKS_ARCHIVE, max_passes=max_passes
    )
    assert_rows_equal(
        refined,
        [
            (path, len(tokens), *bounds[path], last_changed_pass[path])
            for path, tokens in tokens_by_path.items()
        ],
    )


def test_refinement_passes_do_not_shuffle_books(
    spark, configured, monkeypatch, capsys, books
):
    original_cut, results = boundaries._cut, []

    def cut_and_explain(*args):
        result = original_cut(*args)
        result.explain("formatted")
        return result

    monkeypatch.setattr(boundaries, "_cut", cut_and_explain)
    for budget in (1 << 20, 0):
        with configured({BROADCAST_SETTING: budget}):
            results.append(
                table_to_rows(
                    refine_boundaries(
                        make_df(spark, BOOK_FILES, books),
                        SHORT_BOOKS_ARCHIVE,
                        max_passes=2,
                    )
                )
            )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "codes#" in columns for columns in exchange_inputs
    )
    assert_rows_equal(*results)


def test_large_partition_is_processed_in_multiple_shards(spark, tmp_path):
    n_books = 2 * cut_search.BOOKS_PER_SHARD + 1
    rows = [(str(n), "licence " * n + "whale " * 20 + "refund") for n in range(n_books)]
    passages = make_df(
        spark, "label int, text string", list(enumerate(["licence", "whale", "refund"]))
    )
    single_partition_df = make_df(spark, "path string, text string", rows).coalesce(1)
    stripped = strip_with_model(
        single_partition_df, passages, str(tmp_path / "bodies"), SHORT_BOOKS_ARCHIVE
    )
    assert_rows_equal(
        stripped.select("path", "body_from", "body_to"),
        [(str(n), n, n + 20) for n in range(n_books)],
    )


@pytest.mark.parametrize(
    "query", [book_models.model_boundaries, book_models.refine_boundaries]
)
def test_body_covers_most_of_a_full_size_book(
    spark, sample_tables, empty_tables, query
):
    rows = table_to_rows(
        query(spark, sample_tables).select("n_tokens", "body_from", "body_to")
    )
    assert rows and all(
        0 <= start and end <= n < 1.25 * (end - start) for n, start, end in rows
    )
    assert_rows_equal(query(spark, empty_tables), [])
