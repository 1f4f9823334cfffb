"""Model lifecycle jobs: training, incremental refresh, release gating, scoring and drift monitoring."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from flyleaf.functions.decisions import predict
from flyleaf.functions.text import lower_case, terms
from flyleaf.operators import confusion
from flyleaf.operators.drift import compute_weekly_drift
from flyleaf.operators.lookup import build_log_likelihood_lookup
from flyleaf.operators.scaling import materialize
from flyleaf.operators.scoring import (
    classify_blocks,
    score_blocks,
    merge_consecutive_blocks,
)
from flyleaf.operators.splits import get_labelled_passages
from flyleaf.operators.training import (
    TermCounts,
    merge_term_counts,
    count_book_terms,
    get_count_columns,
)
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    BLOCK_SIZE,
    LABELS,
    MODEL,
    SPAN_BLOCK_SIZE,
    Archive,
    ModelSettings,
)
from flyleaf.sources.book_store import CorpusStore
from flyleaf.sources.folders import new_output
from flyleaf.sources.model_store import EvaluatedModel, ModelStore, SavedModel
from flyleaf.sources.tables import read_parquet_like


def train_and_save(
    books: DataFrame,
    model_dir: str,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    corpus_version: int | None = None,
) -> SavedModel:
    """Fit the three per-class term distributions on the training split and save the model.

    If the books come from a stored corpus, pass ``corpus_version`` so that ``refresh_model`` can
    update the model incrementally from that version.
    """
    counts = count_book_terms(books, archive, settings)
    return ModelStore(books.sparkSession, model_dir).save(
        counts, settings, archive, corpus_version
    )


def refresh_model(corpus: CorpusStore, model_dir: str) -> DataFrame:
    """Incrementally update a saved model to the latest corpus version.

    Returns ``(label, term, old_cnt, new_cnt, new_prob)`` for each count that changed.

    Only changed books are processed: their old term counts are subtracted and their new ones added,
    which exactly matches a full retrain. The counts and corpus version are committed atomically,
    so a repeated or restarted refresh is idempotent.
    """
    store = ModelStore(corpus.spark, model_dir)
    old_model = store.load()
    version = corpus.version()
    merged_counts = materialize(_get_old_and_new_counts(corpus, old_model, version))
    new_model = (
        old_model
        if version == old_model.corpus_version
        else store.save(
            _select_new_counts(merged_counts),
            old_model.settings,
            old_model.archive,
            version,
        )
    )

    stack_args = ", ".join(
        f"{label}, old_{label}, cnt_{label}, {new_model.counts.share(label)}"
        for label in LABELS
    )
    unpivoted = merged_counts.selectExpr(
        "term",
        f"stack({len(LABELS)}, {stack_args}) AS (label, old_cnt, new_cnt, new_prob)",
    )
    return unpivoted.filter("old_cnt != new_cnt").select(
        "label", "term", "old_cnt", "new_cnt", "new_prob"
    )


def _get_old_and_new_counts(
    corpus: CorpusStore, old_model: SavedModel, version: int
) -> DataFrame:
    """Return term counts at ``version`` (``cnt_0`` to ``cnt_2``), then the saved counts (``old_0`` to ``old_2``)."""
    if old_model.corpus_version is None:
        raise ValueError("the saved model was not fitted to a stored corpus")
    changed_books = corpus.changes(old_model.corpus_version, version)
    count_deltas = count_book_terms(
        changed_books, old_model.archive, old_model.settings, weight="sign"
    )
    return merge_term_counts(
        old_model.counts.table.selectExpr(
            "*", *(f"cnt_{label} AS old_{label}" for label in LABELS)
        ),
        count_deltas.selectExpr("*", *(f"0L AS old_{label}" for label in LABELS)),
    )


def _select_new_counts(merged_counts: DataFrame) -> DataFrame:
    return merged_counts.filter(
        " OR ".join(f"cnt_{label} > 0" for label in LABELS)
    ).select("term", *get_count_columns(merged_counts))


def release_model(
    corpus: CorpusStore,
    passages: DataFrame,
    model_dir: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build a refreshed candidate and promote it if it is no worse than the active model on the labelled passages.

    Returns the confusion matrices of the ``old`` and ``new`` models, each with its ``balanced_accuracy``
    and an ``in_service`` flag. Accuracies are compared as exact fractions. If there are no blocks to
    evaluate, the old model stays active. Both models, their results and the promotion decision are
    recorded in one atomic commit, so an interrupted run has no effect.
    """
    store = ModelStore(corpus.spark, model_dir)
    old_model = store.load()
    version = corpus.version()
    merged_counts = _get_old_and_new_counts(corpus, old_model, version)
    multi_model_counts = TermCounts.measure(
        merged_counts.toDF("term", *(f"cnt_{i}" for i in range(2 * len(LABELS)))),
        materialize,
    )
    new_counts = _select_new_counts(
        multi_model_counts.table.toDF(*merged_counts.columns)
    )
    models = {
        "new": store.add_candidate(
            new_counts, old_model.settings, old_model.archive, version
        ),
        "old": old_model,
    }

    confusion_counts = materialize(
        _evaluate_models(
            get_labelled_passages(passages),
            multi_model_counts,
            old_model.settings,
            block_size,
        )
    )
    rows_by_model = {row.model: row for row in confusion_counts.collect()}
    matrices = {
        name: {cell: rows_by_model[i][cell] for cell in confusion.CELL_COLUMNS}
        for i, name in enumerate(models)
    }
    scores = {
        name: confusion.balanced_accuracy(matrix) for name, matrix in matrices.items()
    }
    winner = (
        "new" if scores["new"] is not None and scores["new"] >= scores["old"] else "old"
    )

    accuracies = {
        name: None if score is None else float(score) for name, score in scores.items()
    }
    results = {
        name: dict(
            matrices[name], block_size=block_size, balanced_accuracy=accuracies[name]
        )
        for name in models
    }
    store.record_trial(
        {name: EvaluatedModel(models[name], results[name]) for name in models}, winner
    )

    lookup_arrays = {
        "model": lit(list(models)),
        "balanced_accuracy": lit(list(accuracies.values())).cast("array<double>"),
    }
    comparison = confusion.matrix_rows(confusion_counts).withColumns(
        {name: values[col("model")] for name, values in lookup_arrays.items()}
    )
    return comparison.withColumn("in_service", col("model") == winner)


def _evaluate_models(
    examples: DataFrame,
    multi_model_counts: TermCounts,
    settings: ModelSettings,
    block_size: int,
) -> DataFrame:
    """Return confusion counts per ``model``, tokenising and looking up the examples once for all models."""
    texts = examples.selectExpr("passage_id", "label AS actual", "text")
    lookup = build_log_likelihood_lookup(multi_model_counts, settings.floor)
    scored_blocks = score_blocks(
        texts, terms(col("text"), settings.min_length), lookup, [block_size]
    )
    prediction_cols = [
        predict(scores, block_size) for scores in batched(lookup.per_token, len(LABELS))
    ]
    predictions = scored_blocks.select(
        "actual", posexplode(array(*prediction_cols)).alias("model", "predicted")
    )
    return confusion.confusion_counts_grid(
        predictions, model=range(len(prediction_cols))
    )


def monitor_deliveries(
    deliveries: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write and return the weekly drift of deliveries from the active model, using its saved settings."""
    spark = deliveries.sparkSession
    with new_output(spark, output_dir) as staging_dir:
        model = ModelStore(spark, model_dir).load()
        weekly_drift = compute_weekly_drift(
            deliveries, model.counts, model.archive, model.settings
        )
        weekly_drift.write.parquet(str(staging_dir))
    return read_parquet_like(weekly_drift, output_dir)


def score_deliveries(
    deliveries: DataFrame,
    model_dir: str,
    output_dir: str,
    block_size: int = SPAN_BLOCK_SIZE,
) -> DataFrame:
    """Write and return the spans of each delivered book, classified as header, body or footer."""
    spark = deliveries.sparkSession
    with new_output(spark, output_dir) as staging_dir:
        model = ModelStore(spark, model_dir).load()
        books = deliveries.filter("NOT withdrawn").dropDuplicates(["delivery_id"])
        lowercased = books.select("delivery_id", lower_case("text").alias("text"))
        spans = merge_consecutive_blocks(
            classify_blocks(lowercased, model.counts, model.settings, [block_size]),
            "delivery_id",
        )
        spans.write.parquet(str(staging_dir))
    return read_parquet_like(spans, output_dir)
