"""Tests for experiments, diagnostics and log analyses against reference implementations using exact fractions."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product
from statistics import fmean

import pytest

from flyleaf.operators import experiments, sections
from flyleaf.plans import book_models, passages, runs, variants
from flyleaf.settings import DEFAULT_ARCHIVE
from flyleaf.sources.tables import BLOCK_PREDICTIONS, BOOK_FILES, PASSAGES
from tests import brute_force, made_up
from tests.brute_force import fit, likelihood, confusion_matrix, predict, tokens
from tests.comparing import assert_rows_equal
from tests.made_up import PREFIX, SHORT_BOOKS_ARCHIVE, make_df

CLASSES = range(3)
BLOCK_SIZES = (3, 5, 10, 15, 20, 25)
BOOKS = made_up.make_short_books(15)


def digest(key):
    return hashlib.md5(f"123:{key}".encode()).hexdigest()


def get_passage_rows(held_out):
    labelled = (row for row in made_up.odd_rows()[PASSAGES] if row[2] in CLASSES)
    return [row for row in labelled if (digest(row[1]) < "4ccccccd") == held_out]


def split_train_test(tokenize=tokens):
    return [
        [(label, tokenize(text)) for _, _, label, text in get_passage_rows(held_out)]
        for held_out in (False, True)
    ]


def split_into_blocks(examples, size=3):
    return [
        (label, terms[end - size : end])
        for label, terms in examples
        for end in range(size, len(terms) + 1, size)
    ]


def predict_from_scores(scores):
    return scores.index(max(scores)) if scores.count(max(scores)) == 1 else 2


def compute_confusion_matrix(probability, test):
    """Return the confusion matrix for test blocks scored with ``probability(label, term)``."""
    cells = Counter(
        (
            label,
            predict_from_scores(
                [math.prod(probability(c, term) for term in block) for c in CLASSES]
            ),
        )
        for label, block in split_into_blocks(test)
    )
    return [(actual, *(cells[actual, c] for c in CLASSES)) for actual in CLASSES]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def safe_divide(dividend, divisor):
    return dividend / divisor if divisor else None


TRAIN, TEST = split_train_test()
MODEL = fit(TRAIN)
SCORED_BLOCKS = [
    (label, block, [likelihood(counts, block) for counts in MODEL])
    for label, block in split_into_blocks(TEST)
]
PREDICTION_LOG = sorted(
    {
        row[:6]
        for row in made_up.odd_rows()[BLOCK_PREDICTIONS]
        if row[3] in CLASSES and row[5] in CLASSES
    }
)


@pytest.fixture(scope="module")
def book_sections():
    split_books = (
        (path, brute_force.split_sections(text, SHORT_BOOKS_ARCHIVE))
        for path, _, _, text in BOOKS
    )
    return [
        (path, label, tokens(text))
        for path, section_texts in split_books
        for label, text in enumerate(section_texts)
    ]


def test_binary_classifier(spark, book_sections):
    by_split = group_by_key(
        (brute_force.held_out(p, SHORT_BOOKS_ARCHIVE), (int(c == 1), terms))
        for p, c, terms in book_sections
    )
    model, expected = fit(by_split[False]), []
    for size in BLOCK_SIZES:
        test_blocks = split_into_blocks(by_split[True], size)
        cells = Counter(
            (c, int(likelihood(model[1], block) > likelihood(model[0], block)))
            for c, block in test_blocks
        )
        for c in (0, 1):
            recall = safe_divide(cells[c, c], cells[c, 0] + cells[c, 1])
            precision = safe_divide(cells[c, c], cells[0, c] + cells[1, c])
            expected.append((size, c, cells[c, 0], cells[c, 1], recall, precision))
    assert_rows_equal(
        experiments.evaluate_binary_classifier(
            make_df(spark, BOOK_FILES, BOOKS), SHORT_BOOKS_ARCHIVE
        ),
        expected,
    )


def test_cross_validation(spark, book_sections):
    def assign_fold(path):
        return int(digest(path.removeprefix(PREFIX).replace(".txt", ""))[:8], 16) % 5

    expected = []
    for fold in range(5):
        by_split = group_by_key(
            (assign_fold(path) == fold, (label, terms))
            for path, label, terms in book_sections
        )
        expected += [
            (fold, *row)
            for row in confusion_matrix(fit(by_split[False]), by_split[True], 3)
        ]
    assert_rows_equal(
        experiments.cross_validate(
            make_df(spark, BOOK_FILES, BOOKS), SHORT_BOOKS_ARCHIVE
        ),
        expected,
    )


def test_section_gaps_and_overlaps_match_hand_computed_values(spark):
    header = "x produced by"
    gap = " an ebook"
    story = " a" * 80 + " "
    footer = "project quillmere y"
    book = make_df(
        spark, "path string, text string", [("p", header + gap + story + footer)]
    )
    assert_rows_equal(
        sections.section_coverage(book, SHORT_BOOKS_ARCHIVE),
        [("p", 202, 13, 161 + 19, 19, 9, 19)],
    )


def test_add_one_smoothing(spark, odd_tables):
    n_terms = len(set().union(*MODEL))
    expected = compute_confusion_matrix(
        lambda c, term: Fraction(MODEL[c][term] + 1, MODEL[c].total() + n_terms), TEST
    )
    assert_rows_equal(variants.evaluate_laplace(spark, odd_tables), expected)


def test_stop_words(spark, odd_tables):
    def tokenize(text):
        return [
            word
            for word in re.findall("[a-z0-9]+", (text or "").lower())
            if word not in ("a", "whale")
        ]

    train, test = split_train_test(tokenize)
    assert_rows_equal(
        variants.evaluate_stop_words(spark, odd_tables),
        confusion_matrix(fit(train), test, 3),
    )


def test_learned_priors(spark, odd_tables):
    expected = []
    for size, actual in product(BLOCK_SIZES, CLASSES):
        blocks = [
            block for label, block in split_into_blocks(TEST, size) if label == actual
        ]
        uniform_preds = [predict(MODEL, block) for block in blocks]
        learned_preds = [
            predict_from_scores(
                [likelihood(counts, block) * counts.total() for counts in MODEL]
            )
            for block in blocks
        ]
        n_changed = sum(a != b for a, b in zip(uniform_preds, learned_preds))
        expected.append(
            (
                size,
                actual,
                len(blocks),
                uniform_preds.count(actual),
                learned_preds.count(actual),
                n_changed,
            )
        )
    assert_rows_equal(variants.evaluate_learned_priors(spark, odd_tables), expected)


def test_grid_search(spark, odd_tables):
    def evaluate(min_length, floor_exponent):
        train, test = split_train_test(
            lambda text: re.findall(f"[a-z0-9]{{{min_length},}}", (text or "").lower())
        )
        model = fit(train)
        return compute_confusion_matrix(
            lambda c, term: Fraction(model[c][term], model[c].total())
            or Fraction(10) ** floor_exponent,
            test,
        )

    expected = [
        (*params, *row)
        for params in product((3, 4, 5, 6), (-6, -8, -10, -12))
        for row in evaluate(*params)
    ]
    assert_rows_equal(variants.parameter_grid(spark, odd_tables), expected)


def test_learning_curve(spark, odd_tables):
    expected = []
    for percent in (1, 5, 10, 25, 50, 100):
        sampled = [
            row
            for row in get_passage_rows(False)
            if int(digest(row[1])[8:16], 16) % 100 < percent
        ]
        model = fit((label, tokens(text)) for _, _, label, text in sampled)
        expected += [
            (percent, c, model[c].total(), *counts)
            for c, *counts in confusion_matrix(model, TEST, 3)
        ]
    assert_rows_equal(variants.learning_curve(spark, odd_tables), expected)


def test_pruning_with_tied_term_counts(spark, odd_tables):
    def evaluate(limit):
        top_terms = [
            dict(sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit])
            for counts in MODEL
        ]
        matrix = compute_confusion_matrix(
            lambda c, term: Fraction(top_terms[c].get(term, 0), MODEL[c].total())
            or brute_force.PROBABILITY_FLOOR,
            TEST,
        )
        return [
            (limit, c, sum(top_terms[c].values()), *counts) for c, *counts in matrix
        ]

    limits = (3, 25, 64, 1000)
    pruned = experiments.evaluate_pruned_models(
        PASSAGES.load(spark, odd_tables), term_limits=limits
    )
    assert_rows_equal(pruned, [row for limit in limits for row in evaluate(limit)])


def test_self_training(spark, odd_tables):
    unlabelled = split_into_blocks(
        (i, tokens(text))
        for i, _, label, text in made_up.odd_rows()[PASSAGES]
        if label is None
    )
    weights = [[0, 0, 0] for _ in unlabelled]
    for _ in range(5):
        model = fit(TRAIN + TEST)
        for (_, block), block_weights in zip(unlabelled, weights):
            for c, term in product(CLASSES, block):
                model[c][term] += block_weights[c]
        likelihoods = [
            [math.prod(max(m[t] / m.total(), 1e-8) for t in block) for m in model]
            for _, block in unlabelled
        ]
        weights = [[score / sum(scores) for score in scores] for scores in likelihoods]
    by_passage = group_by_key(
        (i, block_weights) for (i, _), block_weights in zip(unlabelled, weights)
    )
    expected = [
        (i, len(passage_weights), *map(fmean, zip(*passage_weights)))
        for i, passage_weights in by_passage.items()
    ]
    assert_rows_equal(variants.self_training(spark, odd_tables), expected)


def test_chunk_profile(spark, odd_tables):
    model, outcomes = fit(TRAIN + TEST), Counter()
    for *_, text in made_up.odd_rows()[BOOK_FILES]:
        if brute_force.is_in_length_band(text, DEFAULT_ARCHIVE):
            words = re.findall(r"\w+", text, re.ASCII)
            for i in range(245):
                chunk_tokens = tokens(
                    " ".join(words[i * len(words) // 245 : (i + 1) * len(words) // 245])
                )
                outcomes[i, predict(model, chunk_tokens) if chunk_tokens else None] += 1
    expected = [(i, *(outcomes[i, c] for c in (None, *CLASSES))) for i in range(245)]
    assert_rows_equal(book_models.chunk_class_profile(spark, odd_tables), expected)


def test_distinctive_terms(spark, odd_tables):
    expected = []
    for label, counts in enumerate(MODEL):
        other_classes = MODEL[:label] + MODEL[label + 1 :]
        ratios = {
            t: float(
                likelihood(counts, [t])
                / max(likelihood(other, [t]) for other in other_classes)
            )
            for t in counts
        }
        top_terms = sorted(
            (-float(f"{ratio:.5e}"), term) for term, ratio in ratios.items()
        )[:50]
        expected += [
            (label, rank, term, counts[term], ratios[term])
            for rank, (_, term) in enumerate(top_terms, 1)
        ]
    assert_rows_equal(passages.distinctive_terms(spark, odd_tables), expected)


def test_confident_errors(spark, odd_tables):
    errors = defaultdict(list)
    for passage_id, _, label, text in get_passage_rows(True):
        scores = [likelihood(counts, tokens(text)) for counts in MODEL]
        if scores.count(max(scores)) == 1 and predict_from_scores(scores) != label:
            odds = max(scores) / scores[label]
            margin = math.log(odds.numerator) - math.log(odds.denominator)
            errors[label, predict_from_scores(scores)].append(
                (-round(margin, 3), passage_id, len(tokens(text)), margin)
            )
    expected = [
        (*cell, rank, *row[1:])
        for cell, rows in errors.items()
        for rank, row in enumerate(sorted(rows)[:20], 1)
    ]
    assert expected
    assert_rows_equal(passages.confident_errors(spark, odd_tables), expected)


def test_unseen_terms_and_ties(spark, odd_tables):
    vocabulary, expected = set().union(*MODEL), []
    for c in CLASSES:
        terms = [
            term
            for label, passage_terms in TEST
            if label == c
            for term in passage_terms
        ]
        unseen_counts = sum(term not in MODEL[c] for term in terms), sum(
            term not in vocabulary for term in terms
        )
        flags = [
            (1, vocabulary.isdisjoint(b), scores.count(max(scores)) > 1)
            for label, b, scores in SCORED_BLOCKS
            if label == c
        ]
        expected.append((c, len(terms), *unseen_counts, *map(sum, zip(*flags))))
    assert_rows_equal(passages.unseen_terms_and_ties(spark, odd_tables), expected)


def test_calibration(spark, odd_tables):
    outcomes = [
        (predict_from_scores(scores), max(scores) / sum(scores), label)
        for label, _, scores in SCORED_BLOCKS
    ]
    bins = group_by_key(
        ((c, min(19, int(20 * round(confidence, 6)))), (c == label, confidence))
        for c, confidence, label in outcomes
    )
    expected = [
        (*key, len(rows), sum(row[0] for row in rows), fmean(row[1] for row in rows))
        for key, rows in bins.items()
    ]
    assert_rows_equal(passages.posterior_calibration(spark, odd_tables), expected)


def test_threshold_curve(spark, odd_tables):
    outcomes = [
        (label != 1, round(1 - scores[1] / sum(scores), 6))
        for label, _, scores in SCORED_BLOCKS
    ]
    expected = []
    for threshold in range(101):
        cells = Counter(
            (is_boilerplate, 100 * score >= threshold)
            for is_boilerplate, score in outcomes
        )
        tp, fn, fp, tn = (cells[cell] for cell in product((True, False), repeat=2))
        expected.append(
            (
                threshold,
                tp,
                fn,
                fp,
                tn,
                safe_divide(tp, tp + fp),
                safe_divide(tp, tp + fn),
            )
        )
    assert_rows_equal(passages.boilerplate_threshold_curve(spark, odd_tables), expected)


def test_majority_baseline(spark, odd_tables):
    expected = []
    for run, pairs in group_by_key(
        (row[:2], (row[3], row[5])) for row in PREDICTION_LOG
    ).items():
        actual, predicted = map(Counter, zip(*pairs))
        correct = Counter(a for a, p in pairs if a == p)
        balanced_accuracy = fmean(correct[c] / n for c, n in actual.items())
        macro_f1 = fmean(2 * correct[c] / n for c, n in (actual + predicted).items())
        binary_accuracy = fmean((a == 1) == (p == 1) for a, p in pairs)
        accuracy_and_baseline = correct.total() / len(pairs), max(
            actual.values()
        ) / len(pairs)
        expected.append(
            (
                *run,
                len(pairs),
                *accuracy_and_baseline,
                balanced_accuracy,
                macro_f1,
                binary_accuracy,
            )
        )
    assert_rows_equal(runs.majority_baseline(spark, odd_tables), expected)


def test_books_ranked_by_errors(spark, odd_tables):
    expected = []
    for run, outcomes in group_by_key(
        (row[:2], (row[2], row[3] != row[5])) for row in PREDICTION_LOG
    ).items():
        ranked = sorted(
            (-sum(flags), book, len(flags))
            for book, flags in group_by_key(outcomes).items()
            if any(flags)
        )
        total_errors = sum(is_error for _, is_error in outcomes)
        expected += [
            (*run, rank, book, n_blocks, -neg_errors, -neg_errors / total_errors)
            for rank, (neg_errors, book, n_blocks) in enumerate(ranked[:10], 1)
        ]
    assert_rows_equal(runs.worst_books(spark, odd_tables), expected)


def test_error_rate_by_position(spark, odd_tables):
    by_section = group_by_key(
        (row[:4], row[3] != row[5]) for row in PREDICTION_LOG
    ).items()
    by_decile = group_by_key(
        ((size, actual, 10 * i // len(flags)), is_error)
        for (_, size, _, actual), flags in by_section
        for i, is_error in enumerate(flags)
    )
    expected = [
        (*key, len(flags), sum(flags), fmean(flags)) for key, flags in by_decile.items()
    ]
    assert_rows_equal(runs.errors_by_position(spark, odd_tables), expected)


def test_run_comparison(spark, odd_tables):
    outcomes = defaultdict(list)
    for (size, _, actual, _), predictions in group_by_key(
        (row[1:5], (row[0], row[5])) for row in PREDICTION_LOG
    ).items():
        for (run_a, a), (run_b, b) in pairwise(predictions):
            cells = [
                (a == actual, b == actual) == cell
                for cell in product((True, False), repeat=2)
            ]
            outcomes[run_a, run_b, size].append([*cells, a != b])
    assert_rows_equal(
        runs.run_comparison(spark, odd_tables),
        [(*key, *map(sum, zip(*rows))) for key, rows in outcomes.items()],
    )
