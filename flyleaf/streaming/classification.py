"""Streaming classification of unlabelled passages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flyleaf.functions.text import terms
from flyleaf.operators.scoring import classify_blocks, count_predictions
from flyleaf.operators.splits import get_labelled_passages, get_unlabelled_passages
from flyleaf.operators.training import count_terms
from flyleaf.settings import DEFAULT_ARCHIVE, LABELS, MODEL, ModelSettings
from flyleaf.sources.folders import StoragePath
from flyleaf.sources.model_store import ModelStore, SavedModel
from flyleaf.streaming import batches

_SCHEMA = ", ".join(
    ["passage_id bigint", *(f"pred_{label} bigint" for label in LABELS)]
)


class ClassificationStream:
    """Count block predictions by class for each unlabelled passage.

    The model is saved alongside the checkpoint, so a restarted stream scores with the same model.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = StoragePath(spark, root)
        self._models = ModelStore(spark, self._root / "model")
        self._results = batches.BatchTable(self._root / "results", _SCHEMA)

    def fit_once(self, passages: DataFrame, settings: ModelSettings = MODEL) -> None:
        """Fit and save a model on the labelled passages, unless a saved model already exists."""
        if not self._models.exists():
            term_counts = count_terms(
                get_labelled_passages(passages), terms(col("text"), settings.min_length)
            )
            self._models.save(term_counts, settings, DEFAULT_ARCHIVE)

    @cached_property
    def _model(self) -> SavedModel:
        return self._models.load()

    def apply(self, passages: DataFrame, batch_id: int) -> None:
        """Classify one micro-batch and append its results, unless they were already written."""
        unlabelled = get_unlabelled_passages(passages)
        blocks = classify_blocks(unlabelled, self._model.counts, self._model.settings)
        prediction_counts = count_predictions(
            blocks.select("passage_id", "predicted"), unlabelled.select("passage_id")
        )
        self._results.add(prediction_counts, batch_id)

    def start(
        self, passages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger_interval``, it processes the available data and stops."""
        return batches.start(
            passages.filter("label IS NULL"), self._root, self.apply, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return ``(passage_id, pred_0, pred_1, pred_2)``: each passage's block counts by predicted class."""
        return self._results.read()
