"""Tests for approximate aggregations and template detection against exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flyleaf.operators import resampling
from flyleaf.operators.bootstrap import accuracy_interval
from flyleaf.operators.scaling import materialize
from flyleaf.operators.templates import assign_templates
from flyleaf.operators.training import find_frequent_terms
from flyleaf.plans import corpus, dumps, runs, sections
from flyleaf.plans.dumps_sql import DUMPED_LENGTHS_SQL
from flyleaf.plans.sections_sql import FREQUENT_TERMS_SQL
from flyleaf.sources.tables import BLOCK_PREDICTIONS, BOOK_FILES
from tests import brute_force, made_up
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    table_to_rows,
    run_sql,
)
from tests.made_up import make_df

parametrize_all_tables = pytest.mark.parametrize(
    "tables", ["larger_tables", "odd_tables", "empty_tables"]
)


@parametrize_all_tables
def test_approx_vocabulary_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = defaultdict(Counter, {("all", None): Counter()})
    for _, shelf, _, text in table_to_rows(BOOK_FILES.load(spark, data_dir)):
        for scope in [("all", None), ("shelf", shelf)]:
            exact_counts[scope].update(brute_force.tokens(text))

    rows = table_to_rows(corpus.approx_vocabulary(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for scope, shelf, n_tokens, n_terms in rows:
        assert n_tokens == exact_counts[scope, shelf].total()
        assert n_terms == pytest.approx(len(exact_counts[scope, shelf]), rel=0.05)


@parametrize_all_tables
def test_approx_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_lengths = sorted(
        n
        for (n,) in table_to_rows(run_sql(DUMPED_LENGTHS_SQL, data_dir))
        if n is not None
    )
    rows = table_to_rows(dumps.approx_length_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (pct, len(sorted_lengths)) for pct in (1, 5, 10, 25, 50, 75, 90, 95, 99)
    ]
    for pct, total, n_words in rows:
        allowed_lengths = [
            n
            for rank, n in enumerate(sorted_lengths, 1)
            if abs(rank - pct * total / 100) <= total / 1000 + 1
        ]
        assert n_words in (allowed_lengths or [None])


def assert_intervals(rows, log_rows):
    counts_by_run = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for run_id, block_size, book_id, actual, _, predicted, _ in set(log_rows):
        if actual in (0, 1, 2) and predicted in (0, 1, 2):
            counts_by_run[run_id, block_size][book_id] += (actual == predicted, 1)

    assert sorted(row[:2] for row in rows) == sorted(counts_by_run)
    for run_id, block_size, n_books, accuracy, low, high in rows:
        book_counts = np.array(list(counts_by_run[run_id, block_size].values()))
        draws = np.random.default_rng(0).multinomial(
            len(book_counts), [1 / len(book_counts)] * len(book_counts), 20_000
        )
        correct, total = (draws @ book_counts).T
        bounds = np.quantile(correct / total, [0.005, 0.06, 0.94, 0.995])
        assert (n_books, accuracy) == (
            len(book_counts),
            book_counts[:, 0].sum() / book_counts[:, 1].sum(),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@parametrize_all_tables
def test_interval_matches_reference_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_rows = table_to_rows(BLOCK_PREDICTIONS.load(spark, data_dir))
    assert_intervals(table_to_rows(runs.accuracy_interval(spark, data_dir)), log_rows)


def test_multi_page_interval_is_correct_and_deterministic(spark):
    rng = random.Random(9)
    log_rows = [
        (
            1,
            3,
            book_id,
            1,
            block_index,
            int(rng.random() < book_accuracy),
            made_up.START_TIME,
        )
        for book_id, book_accuracy in enumerate(rng.choices([0.2, 0.95], k=1300))
        for block_index in range(3000 if book_id == 0 else rng.randrange(1, 9))
    ]
    predictions_df = make_df(spark, BLOCK_PREDICTIONS, log_rows)
    rows = table_to_rows(accuracy_interval(predictions_df))
    assert_intervals(rows, log_rows)
    assert table_to_rows(accuracy_interval(predictions_df.repartition(7))) == rows


@pytest.mark.parametrize("predicted", ["pmod(xxhash64(id), 2)", "id div 512"])
def test_interval_preserves_between_page_variance(spark, predicted):
    run_books_df = (
        spark.range(513)
        .selectExpr("id", "1L AS run")
        .union(spark.range(1024).selectExpr("id", "2L"))
    )
    outcomes = table_to_rows(run_books_df.selectExpr("run", "id", predicted))
    log_rows = [
        (run_id, 3, book_id, 1, 0, outcome, made_up.START_TIME)
        for run_id, book_id, outcome in outcomes
    ]
    assert_intervals(
        table_to_rows(accuracy_interval(make_df(spark, BLOCK_PREDICTIONS, log_rows))),
        log_rows,
    )


def test_page_draw_counts_form_single_multinomial_sample():
    counts = np.array(
        [resampling.sample_page_draw_counts(5, 2100, page, 4000) for page in range(5)]
    )
    probabilities = np.array([512, 512, 512, 512, 52]) / 2100
    assert set(counts.sum(axis=0)) == {2100}
    assert counts.mean(axis=1) == pytest.approx(2100 * probabilities, rel=0.01)
    assert counts.var(axis=1) == pytest.approx(
        2100 * probabilities * (1 - probabilities), rel=0.1
    )


def assert_templates(rows, expected):
    """Assert that each section has one row and the detected templates match the expected ones up to renumbering."""
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all((row[2] is None) == (expected[row[:2]] is None) for row in rows)
    template_counts = Counter(row[1:3] for row in rows)
    expected_templates = {
        (section, template) for (_, section), template in expected.items()
    }
    assert (
        len(template_counts)
        == len({(*row[1:3], expected[row[:2]]) for row in rows})
        == len(expected_templates)
    )
    assert all(row[5] == (row[2] and template_counts[row[1:3]]) for row in rows)


def make_random_text(rng, n_words, vocabulary_size=5000):
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


def test_detects_templates_in_near_duplicates_with_or_without_marker(spark):
    rng = random.Random(6)
    sentence_pool = [make_random_text(rng, 9, 80) for _ in range(30)]
    headers, footers = (
        [rng.sample(sentence_pool, 12) for _ in range(n)] for n in (4, 2)
    )

    def make_near_duplicate(sentences):
        perturbed = [
            sentence if rng.random() < 0.93 else rng.choice(sentence_pool)
            for sentence in sentences
        ]
        return ". ".join([f"Title{rng.random()}", *perturbed])

    expected, books = {}, []
    for book_id in range(90):
        header_id = rng.choices([0, 1, 2, 3, None], [6, 2, 1, 1, 1])[0]
        footer_id = rng.choice([0, 1, None])
        header_suffix = (
            "Here the tale begins at last" if header_id == 1 else "Produced by"
        )
        header_text = (
            ""
            if header_id is None
            else f"{make_near_duplicate(headers[header_id])} {header_suffix}"
        )
        footer_text = (
            ""
            if footer_id is None
            else f"End of Project Quillmere {make_near_duplicate(footers[footer_id])}"
        )
        books.append(
            (
                str(book_id),
                f"{header_text} {make_random_text(rng, rng.choice([40, 900]))} {footer_text}",
            )
        )
        expected |= {
            (str(book_id), "header"): header_id,
            (str(book_id), "footer"): footer_id,
        }

    books_df = make_df(spark, "path string, text string", books)
    rows = table_to_rows(assign_templates(books_df))
    assert_templates(rows, expected)
    unmarked_headers = {
        (row[4], row[6])
        for row in rows
        if row[1] == "header" and expected[row[:2]] == 1
    }
    assert unmarked_headers == {(None, "here the tale begins at last")}
    assert_rows_equal(assign_templates(books_df.repartition(3)), rows)


def test_detects_all_templates_meeting_min_support(spark):
    rng = random.Random(7)
    headers = [make_random_text(rng, 60) for _ in range(50)]
    template_ids = [*list(range(35)) * 11, *list(range(35, 50)) * 8]
    books = [
        (str(book_id), f"{headers[template_id]} {make_random_text(rng, 80)}")
        for book_id, template_id in enumerate(template_ids)
    ]
    expected = {
        (path, "header"): template_id
        for (path, _), template_id in zip(books, template_ids)
    }
    expected |= {(path, "footer"): None for path, _ in books}
    assert_templates(
        table_to_rows(
            assign_templates(make_df(spark, "path string, text string", books))
        ),
        expected,
    )


def test_common_shingle_positions_are_not_materialized_individually(spark, monkeypatch):
    rng, row_counts = random.Random(8), []
    header = make_random_text(rng, 300)
    books = [
        (str(book_id), f"{header} {make_random_text(rng, 80)}")
        for book_id in range(100)
    ]

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("flyleaf.operators.templates.materialize", materialize_spy)
    expected = {(path, "header"): 0 for path, _ in books} | {
        (path, "footer"): None for path, _ in books
    }
    assert_templates(
        table_to_rows(
            assign_templates(make_df(spark, "path string, text string", books))
        ),
        expected,
    )
    assert max(row_counts) <= 300


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_every_book_has_header_and_footer_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    paths = table_to_rows(BOOK_FILES.load(spark, data_dir).select("path"))
    expected = [
        (path, section) for (path,) in paths for section in ("header", "footer")
    ]
    assert_rows_equal(
        sections.header_templates(spark, data_dir).select("path", "section"), expected
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_frequent_terms_are_exact_when_vocabulary_fits_sketch(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        sections.frequent_terms(spark, data_dir), FREQUENT_TERMS_SQL, data_dir
    )


def test_frequent_terms_have_no_false_negatives(spark, larger_tables):
    estimates = {
        row[:2]: row[2:]
        for row in table_to_rows(sections.frequent_terms(spark, larger_tables))
    }
    for label, term, count, n_tokens in table_to_rows(
        run_sql(FREQUENT_TERMS_SQL, larger_tables)
    ):
        estimate, class_tokens = estimates[label, term]
        assert class_tokens == n_tokens and count <= estimate < count + n_tokens / 5000


def test_frequent_terms_stay_within_error_bounds_when_vocabulary_exceeds_sketch(spark):
    rng, one_in = random.Random(19), 100
    documents = [
        (i % 2, [f"term{int(1e6 ** rng.random())}" for _ in range(500)])
        for i in range(396)
    ]
    # A term seen by only a few tasks is overestimated by the counts the other sketches have dropped.
    documents += [(i % 2, ["burst"] * 500) for i in range(4)]
    exact_counts = Counter(
        (label, term) for label, tokens in documents for term in tokens
    )
    examples_df = make_df(
        spark,
        "label int, text string",
        [(label, " ".join(tokens)) for label, tokens in documents],
    )
    rows = table_to_rows(find_frequent_terms(examples_df.repartition(8), one_in=one_in))

    min_count = 100_000 / one_in
    overcounts = {
        (label, term): estimate - exact_counts[label, term]
        for label, term, estimate, _ in rows
    }
    assert {row[-1] for row in rows} == {100_000}
    assert {
        key for key, count in exact_counts.items() if count >= min_count
    } <= overcounts.keys()
    assert (
        0 <= min(overcounts.values()) and 0 < max(overcounts.values()) < min_count / 5
    )
