"""Tests for releasing a refreshed model and monitoring deliveries for drift from the deployed model."""

from datetime import date, datetime

import pytest

from flyleaf.jobs import models
from flyleaf.operators.confusion import CELL_COLUMNS, balanced_accuracy
from flyleaf.operators.training import TermCounts
from flyleaf.settings import Archive, Holdout, LengthBand, ModelSettings
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.model_store import ModelStore
from flyleaf.sources.tables import BOOK_DELIVERIES, BOOK_FILES, PASSAGES
from flyleaf.sources.versions import VersionedStore
from tests.comparing import assert_rows_equal, table_to_rows
from tests.made_up import START_TIME, make_df
from tests.stopping import stopped_at

ARCHIVE = Archive(name="fin", header_phrases=("by",), band=LengthBand(1))
SETTINGS = ModelSettings(min_length=4, holdout=Holdout(fraction=0))


def book(header, body, footer):
    return f"{header} by {body} end of fin {footer}"


def make_delivery(delivery_id, text, received_at=START_TIME, withdrawn=False):
    return (
        delivery_id,
        f"new{delivery_id}",
        None,
        START_TIME,
        received_at,
        withdrawn,
        text,
    )


@pytest.fixture
def service(spark, tmp_path):
    """Return a single-book corpus and the directory of the model trained on it."""
    books_df = make_df(
        spark,
        BOOK_FILES,
        [("first", None, START_TIME, book("note", "whale whale ship ship", "refund"))],
    )
    corpus = CorpusStore.create(books_df, str(tmp_path / "corpus"))
    model_dir = str(tmp_path / "model")
    models.train_and_save(books_df, model_dir, ARCHIVE, SETTINGS, corpus.version())
    return corpus, model_dir


# Synthetic deliveries: duplicate and null texts, and a withdrawal that empties the corpus.
@pytest.mark.parametrize(
    "deliveries",
    [
        [make_delivery(1, book("note", "storm", "refund"))] * 2
        + [make_delivery(2, None)],
        [(1, "first", None, START_TIME, START_TIME, True, None)],
    ],
)
def test_release_computes_term_count_stats_during_write(
    spark, monkeypatch, service, deliveries
):
    corpus, model_dir = service
    corpus.merge(make_df(spark, BOOK_DELIVERIES, deliveries))
    original_measure = TermCounts.measure
    measured_counts = []

    def measure_spy(table, write=None):
        assert write, "the counts were read again"
        measured_counts.append(original_measure(table, write))
        return measured_counts[-1]

    monkeypatch.setattr(TermCounts, "measure", measure_spy)
    results_df = models.release_model(corpus, make_df(spark, PASSAGES, []), model_dir)
    assert set(table_to_rows(results_df.select("model", "in_service"))) == {
        ("old", True),
        ("new", False),
    }
    assert len(measured_counts) == 2
    assert all(counts == original_measure(counts.table) for counts in measured_counts)


def test_model_is_promoted_only_if_accuracy_does_not_regress(spark, tmp_path, service):
    corpus, model_dir = service
    store = ModelStore(spark, model_dir)
    labeled_texts = [
        (0, "Note " * 3),
        (1, "whale " * 3),
        (1, "storm " * 3),
        (1, None),
        (None, "note " * 9),
        (7, "note " * 9),
    ]
    passages_df = make_df(
        spark,
        PASSAGES,
        [(passage_id, 1, *example) for passage_id, example in enumerate(labeled_texts)],
    )

    def run_release(validation_df=passages_df):
        results_df = models.release_model(corpus, validation_df, model_dir).select(
            "model", "balanced_accuracy", "in_service"
        )
        return sorted(set(table_to_rows(results_df)))

    def predict_storm_label(output_name):
        deliveries_df = make_df(
            spark, BOOK_DELIVERIES, [make_delivery(9, "storm " * 15)]
        )
        return (
            models.score_deliveries(
                deliveries_df, model_dir, str(tmp_path / output_name)
            )
            .first()
            .predicted
        )

    corpus.merge(
        make_df(
            spark,
            BOOK_DELIVERIES,
            [make_delivery(1, book("note", "ship", "whale " * 9))],
        )
    )
    assert run_release() == [("new", 0.5, False), ("old", 0.75, True)]
    rejected = store.last_trial()["new"]
    assert (store.load().corpus_version, rejected.model.corpus_version) == (1, 2)
    assert (rejected.model.settings, rejected.model.counts.totals) == (
        SETTINGS,
        (2, 5, 10),
    )
    assert (rejected.result["cell_1_2"], rejected.result["balanced_accuracy"]) == (
        2,
        0.5,
    )

    corpus.merge(
        make_df(
            spark, BOOK_DELIVERIES, [make_delivery(2, book("note", "storm", "refund"))]
        )
    )
    with stopped_at(VersionedStore, "commit"):
        run_release()
    assert run_release(passages_df.limit(0)) == [
        ("new", None, False),
        ("old", None, True),
    ]
    assert (store.load().corpus_version, predict_storm_label("before")) == (1, 2)

    assert run_release() == [("new", 0.75, True), ("old", 0.75, False)]
    assert (store.load().corpus_version, predict_storm_label("after")) == (3, 1)
    assert (
        store.load().counts.totals == (3, 6, 11)
        and store.last_trial()["old"].model.counts.table.count() == 4
    )


def test_balanced_accuracies_are_compared_exactly():
    def score(header_hits, body_hits, n_blocks):
        hits = {"cell_0_0": header_hits, "cell_1_1": body_hits}
        misses = {"cell_0_2": n_blocks - header_hits, "cell_1_2": n_blocks - body_hits}
        return balanced_accuracy(dict.fromkeys(CELL_COLUMNS, 0) | hits | misses)

    assert score(1, 2, 10) == score(3, 0, 10) and score(10**17, 1, 10**18) > score(
        10**17, 0, 10**18
    )


def test_drift_metrics_match_expected_values_using_saved_model_settings(
    spark, tmp_path, service
):
    sunday = datetime(2024, 3, 10, 23, 59, 59)
    monday = datetime(2024, 3, 11)
    unseen_terms = " ".join(f"term{i:02}" for i in reversed(range(12)))
    rows = [
        make_delivery(1, book("note", "whale storm", f"{unseen_terms} term11"), sunday)
    ] * 2
    rows += [
        make_delivery(2, "no marker", sunday),
        make_delivery(3, "by us", sunday),
        make_delivery(4, None, monday),
    ]
    rows.append(make_delivery(5, None, datetime(2024, 5, 1), withdrawn=True))
    drift_df = models.monitor_deliveries(
        make_df(spark, BOOK_DELIVERIES, rows), service[1], str(tmp_path / "drift")
    )

    first_week = (date(2024, 3, 4), 3, 2, 1)
    second_week = (date(2024, 3, 11), 1, 0, 0)
    expected = [
        (first_week, 0, 1, 0, 0.0, []),
        (first_week, 1, 2, 1, 0.5, ["storm"]),
        (first_week, 2, 13, 13, 1.0, ["term11", *(f"term{i:02}" for i in range(9))]),
        *((second_week, label, 0, 0, None, []) for label in range(3)),
    ]
    assert_rows_equal(
        drift_df,
        [(week[0], label, *week[1:], *metrics) for week, label, *metrics in expected],
    )
