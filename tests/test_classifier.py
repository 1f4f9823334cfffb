"""Tests for classifier training, scoring, tie-breaking and metrics."""

import random

import pytest
from pyspark.sql.functions import col

from flyleaf.functions.stemming import stem
from flyleaf.functions.text import terms
from flyleaf.jobs.evaluation import evaluate_books
from flyleaf.operators import confusion, experiments, scoring, splits, training
from flyleaf.operators.logistic import classify_with_regression, fit_regression
from flyleaf.operators.scaling import BROADCAST_SETTING
from flyleaf.operators.tokens import split_into_blocks
from flyleaf.plans import passages, variants
from flyleaf.sources.tables import BOOK_FILES, PASSAGES
from tests import brute_force, made_up
from tests.comparing import assert_rows_equal, table_to_rows
from tests.made_up import SHORT_BOOKS_ARCHIVE, make_df

TINY_CORPUS = [
    "legal legal terms ebook",
    "whale whale ocean ebook",
    "legal terms terms terms",
]


def classify(spark, examples, block):
    model = training.fit(
        make_df(spark, "label int, text string", list(enumerate(examples)))
    )
    text_df = make_df(spark, "id int, text string", [(0, block)])
    blocks = scoring.classify_blocks(text_df, model, block_sizes=[len(block.split())])
    (row,) = scoring.with_posteriors(blocks).collect()
    return row.predicted, [row.post_0, row.post_1, row.post_2]


@pytest.mark.parametrize(
    ("block", "predicted", "posteriors"),
    [
        ("legal legal", 0, [0.8, 0, 0.2]),
        ("whale ocean", 1, [0, 1, 0]),
        ("legal terms", 2, [0.4, 0, 0.6]),
        ("ebook ebook", 2, [0.5, 0.5, 0]),
        ("zebra quilt", 2, [1 / 3, 1 / 3, 1 / 3]),
        ("zebra " * 41 + "whale", 1, [0, 1, 0]),
    ],
)
def test_tiny_model_matches_hand_computed_values(spark, block, predicted, posteriors):
    assert classify(spark, TINY_CORPUS, block) == (
        predicted,
        pytest.approx(posteriors, abs=1e-6),
    )


@pytest.mark.parametrize(("a", "b"), [(2, 3), (3, 5), (2, 7), (3, 3)])
def test_equal_likelihoods_from_different_factors_tie(spark, a, b):
    def make_example(n_alpha, n_bravo):
        return (
            "alpha " * n_alpha
            + "bravo " * n_bravo
            + "other " * (23 - n_alpha - n_bravo)
        )

    assert (
        classify(
            spark,
            [make_example(a, b), make_example(1, a * b), "other"],
            "alpha bravo " * 50,
        )[0]
        == 2
    )


@pytest.mark.parametrize("budget", [1 << 20, 1000, 0])
def test_evaluation_matches_exact_arithmetic_for_any_broadcast_budget(
    spark, configured, budget
):
    books = made_up.make_short_books(24)
    sizes = (2, 4, 7, 45, 500)
    by_split = {True: [], False: []}
    for path, _, _, text in books:
        examples = enumerate(
            map(
                brute_force.tokens,
                brute_force.split_sections(text, SHORT_BOOKS_ARCHIVE),
            )
        )
        by_split[brute_force.held_out(path, SHORT_BOOKS_ARCHIVE)].extend(examples)
    model = brute_force.fit(by_split[False])
    with configured({BROADCAST_SETTING: budget}):
        confusion_counts = evaluate_books(
            make_df(spark, BOOK_FILES, books), sizes, SHORT_BOOKS_ARCHIVE
        )
    expected = [
        (size, *row)
        for size in sizes
        for row in brute_force.confusion_matrix(model, by_split[True], size)
    ]
    assert_rows_equal(confusion.matrix_rows(confusion_counts), expected)


def test_metrics_match_hand_computed_values(spark):
    cells = [(0, 0, 1), (0, 1, 1999), (1, 1, 5), (1, 0, 15)]
    confusion_counts = confusion.confusion_counts(
        make_df(spark, "actual int, predicted int, n bigint", cells), weight="n"
    )
    expected = [
        ("accuracy", "all", 6, 2020, 0.003),
        ("recall", "header", 1, 2000, 0.001),
        ("recall", "novel", 5, 20, 0.25),
        ("recall", "footer", 0, 0, None),
        ("precision", "header", 1, 16, 0.063),
        ("precision", "novel", 5, 2004, 0.002),
        ("precision", "footer", 0, 0, None),
    ]
    assert_rows_equal(confusion.compute_metrics(confusion_counts), expected)


def test_stemmed_evaluation_matches_per_token_stemming(spark):
    passages_df = make_df(spark, PASSAGES, made_up.passages(random.Random(2), 200))
    train, test = (
        [(row[-2], brute_force.tokens(row[-1])) for row in table_to_rows(split)]
        for split in splits.split_passages(passages_df)
    )
    terms_df = make_df(
        spark, "term string", [(term,) for _, tokens in train + test for term in tokens]
    )
    stems = dict(table_to_rows(terms_df.select("term", stem(col("term")))))
    stemmed_train, stemmed_test = (
        [(label, [stems[term] for term in tokens]) for label, tokens in split]
        for split in (train, test)
    )
    baseline_model = brute_force.fit(train)
    stemmed_model = brute_force.fit(stemmed_train)
    expected = [
        (
            label,
            sum(counts),
            len(baseline_model[label]),
            len(stemmed_model[label]),
            *counts,
        )
        for label, *counts in brute_force.confusion_matrix(
            stemmed_model, stemmed_test, 3
        )
    ]
    assert len(stemmed_model[1]) < len(baseline_model[1])
    assert_rows_equal(experiments.evaluate_stemming(passages_df), expected)


def test_stemming_and_regression_accuracy_is_comparable_to_baseline(
    spark, larger_tables
):
    def compute_accuracy(blocks):
        return blocks.selectExpr("avg(int(actual = predicted))").first()[0]

    baseline_accuracy = compute_accuracy(passages.classify_blocks(spark, larger_tables))
    stemmed_rows = variants.evaluate_stemmed(spark, larger_tables).collect()
    assert baseline_accuracy > 0.85
    assert (
        sum(row[f"pred_{row.actual}"] for row in stemmed_rows)
        / sum(r.n_blocks for r in stemmed_rows)
        > baseline_accuracy - 0.02
    )
    assert (
        compute_accuracy(variants.logistic_block_classifier(spark, larger_tables))
        > baseline_accuracy - 0.02
    )


def test_regression_converges_before_max_iterations(spark, odd_tables):
    train = splits.split_passages(PASSAGES.load(spark, odd_tables)).train
    regression = fit_regression(split_into_blocks(train, terms(col("text")), 3)).stages[
        -1
    ]
    *_, previous_loss, final_loss = regression.summary.objectiveHistory
    assert regression.summary.totalIterations < regression.getMaxIter()
    assert previous_loss == pytest.approx(final_loss, rel=1e-6)


def test_regression_assigns_same_probabilities_to_identical_bags_of_words(
    spark, odd_tables
):
    test = splits.split_passages(PASSAGES.load(spark, odd_tables)).test.drop("actual")
    bags = {
        row[:2]: tuple(sorted(row[2]))
        for row in table_to_rows(split_into_blocks(test, terms(col("text")), 3))
    }
    rows = table_to_rows(variants.logistic_block_classifier(spark, odd_tables))
    probabilities_by_bag = {}
    assert sorted(row[:2] for row in rows) == sorted(bags)
    for passage_id, block_idx, _, predicted, *probabilities in rows:
        assert sum(probabilities) == pytest.approx(1) and probabilities[
            predicted
        ] == max(probabilities)
        assert (
            probabilities_by_bag.setdefault(bags[passage_id, block_idx], probabilities)
            == probabilities
        )


def test_regression_handles_missing_classes(spark, odd_tables, empty_tables):
    single_class_df = PASSAGES.load(spark, odd_tables).filter("label = 1")
    assert {
        row[3] for row in table_to_rows(classify_with_regression(single_class_df))
    } == {1}
    assert_rows_equal(variants.logistic_block_classifier(spark, empty_tables), [])
