"""Run each streaming query over its source table until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.plans import inputs
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.tables import BLOCK_PREDICTIONS, BOOK_DELIVERIES, PASSAGES, Table
from flyleaf.streaming.classification import ClassificationStream
from flyleaf.streaming.hourly_confusion import HourlyConfusionStream
from flyleaf.streaming.stories import StoryStream
from flyleaf.streaming.term_counts import TermCountStream


def _read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return table.stream(spark, table.path_in(data_dir))


def stream_strip_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all book deliveries and return the resulting table of stripped stories."""
    stream = StoryStream(spark, new_scratch_path(spark, "story-stream"))
    stream.start(_read_stream(spark, data_dir, BOOK_DELIVERIES)).awaitTermination()
    return stream.read()


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all labelled passages and return the resulting term distributions."""
    stream = TermCountStream(spark, new_scratch_path(spark, "term-stream"))
    stream.start(_read_stream(spark, data_dir, PASSAGES)).awaitTermination()
    return stream.read()


def stream_classify_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labelled passages, then stream the unlabelled ones and return their predictions."""
    stream = ClassificationStream(spark, new_scratch_path(spark, "passage-stream"))
    stream.fit_once(inputs.passages(spark, data_dir))
    stream.start(_read_stream(spark, data_dir, PASSAGES)).awaitTermination()
    return stream.read()


def stream_hourly_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the hourly confusion counts."""
    stream = HourlyConfusionStream(spark, new_scratch_path(spark, "confusion-stream"))
    stream.start(_read_stream(spark, data_dir, BLOCK_PREDICTIONS)).awaitTermination()
    return stream.read()
