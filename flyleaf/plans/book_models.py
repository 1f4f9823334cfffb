"""Queries that train models on whole books or apply models to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.jobs import evaluation, models, requests, stripping
from flyleaf.operators import (
    boundaries,
    confusion,
    diagnostics,
    experiments,
    lengths,
    splits,
    training,
)
from flyleaf.operators.learned_cuts import LearnedMarkers
from flyleaf.plans import inputs
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.tables import BOOK_DELIVERIES, BOOK_FILES, RUN_REQUESTS


def held_out_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw books and return the confusion matrix of held-out three-token blocks, without writing a report."""
    return confusion.matrix_rows(
        evaluation.evaluate_books(inputs.books(spark, data_dir))
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: train on raw books, then write a confusion report and a list of unusable files."""
    return evaluation.train_and_evaluate(
        inputs.books(spark, data_dir), new_scratch_path(spark, "evaluation")
    )


def block_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, recall and precision of one model at six block sizes."""
    return evaluation.sweep_block_sizes(
        inputs.books(spark, data_dir), new_scratch_path(spark, "sweep")
    )


def run_requested_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each valid run request, using its input files and block size."""
    run_requests = RUN_REQUESTS.load(spark, data_dir)
    books = inputs.books(spark, data_dir)
    return requests.run_requests(
        run_requests, books, new_scratch_path(spark, "requests")
    )


def evaluate_two_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a binary story-versus-boilerplate classifier, treating header and footer as one class."""
    return experiments.evaluate_binary_classifier(inputs.books(spark, data_dir))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation over the books and return one confusion matrix per fold."""
    return experiments.cross_validate(inputs.books(spark, data_dir))


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the three word distributions of the training books, then read them back."""
    saved_model = models.train_and_save(
        inputs.books(spark, data_dir), new_scratch_path(spark, "model")
    )
    return saved_model.counts.distributions()


def score_new_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments of each delivered book that the saved model classifies as header, body or footer."""
    model_dir = new_scratch_path(spark, "model")
    models.train_and_save(inputs.books(spark, data_dir), model_dir)
    deliveries = BOOK_DELIVERIES.load(spark, data_dir)
    return models.score_deliveries(
        deliveries, model_dir, new_scratch_path(spark, "stretches")
    )


def _build_corpus_and_stale_model(
    spark: SparkSession, data_dir: str
) -> tuple[CorpusStore, str]:
    """Return a corpus store with the deliveries merged in, and the directory of a model saved before the merge."""
    corpus = CorpusStore.link(
        spark, BOOK_FILES.path_in(data_dir), new_scratch_path(spark, "corpus")
    )
    model_dir = new_scratch_path(spark, "model")
    models.train_and_save(
        inputs.books(spark, data_dir), model_dir, corpus_version=corpus.version()
    )
    corpus.merge(BOOK_DELIVERIES.load(spark, data_dir))
    return corpus, model_dir


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved model with the deliveries and return the term counts that changed."""
    return models.refresh_model(*_build_corpus_and_stale_model(spark, data_dir))


def approve_refreshed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved and refreshed models on the hand-labelled passages and report which one is released."""
    corpus, model_dir = _build_corpus_and_stale_model(spark, data_dir)
    return models.release_model(corpus, inputs.passages(spark, data_dir), model_dir)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly marker coverage, drift from the saved model and trending terms for the delivered books."""
    model_dir = new_scratch_path(spark, "model")
    models.train_and_save(inputs.books(spark, data_dir), model_dir)
    return models.monitor_deliveries(
        BOOK_DELIVERIES.load(spark, data_dir),
        model_dir,
        new_scratch_path(spark, "drift"),
    )


def chunk_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predicted classes at each of 245 chunk positions to show where boilerplate occurs in a book."""
    model = training.fit(splits.get_labelled_passages(inputs.passages(spark, data_dir)))
    return diagnostics.chunk_profile(
        lengths.filter_by_length(inputs.books(spark, data_dir)), model
    )


def model_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the story of each book of usable length with a model trained on hand labels, without markers."""
    books = inputs.books(spark, data_dir)
    passages = inputs.passages(spark, data_dir)
    return stripping.strip_with_model(
        books, passages, new_scratch_path(spark, "bodies")
    )


def marker_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the story lost and boilerplate retained by the markers per book, using the model as the reference."""
    model = training.fit(splits.get_labelled_passages(inputs.passages(spark, data_dir)))
    return boundaries.marker_errors(inputs.books(spark, data_dir), model)


def refine_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the marker-based boundaries without hand labels by alternating model fitting and resegmentation."""
    return boundaries.refine_boundaries(inputs.books(spark, data_dir))


def learn_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the phrases that end headers and start footers at the boundaries found by a model trained on hand labels."""
    books = inputs.books(spark, data_dir)
    passages = inputs.passages(spark, data_dir)
    return stripping.propose_markers(
        books, passages, new_scratch_path(spark, "markers")
    )


def validate_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare markers learned from the training books with the hand-picked markers on the held-out books."""
    books = inputs.books(spark, data_dir)
    passages = inputs.passages(spark, data_dir)
    return stripping.validate_markers(
        books, passages, new_scratch_path(spark, "marker-validation")
    )


def strip_with_learned_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the header and footer from each usable book using the phrases from ``learn_markers``."""
    learned_markers = LearnedMarkers.of_picks(learn_markers(spark, data_dir))
    return stripping.strip_at_markers(
        inputs.books(spark, data_dir),
        learned_markers,
        new_scratch_path(spark, "bodies"),
    )


def export_readable_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's story with case, punctuation and line breaks preserved, and save it as a text file."""
    return stripping.export_stories(
        inputs.books(spark, data_dir), new_scratch_path(spark, "stories")
    )
