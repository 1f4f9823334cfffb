"""Loaders for the text tables, repartitioned for CPU-intensive per-row processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.operators.scaling import repartition_if_small
from flyleaf.sources.tables import BOOK_FILES, LENGTH_DUMPS, PASSAGES


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the book corpus, repartitioning if needed to use all cores."""
    return repartition_if_small(BOOK_FILES.load(spark, data_dir), "path")


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hand-labelled passages, repartitioning if needed to use all cores."""
    return repartition_if_small(PASSAGES.load(spark, data_dir), "passage_id")


def load_length_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the word-count dumps, repartitioning if needed to use all cores."""
    return repartition_if_small(LENGTH_DUMPS.load(spark, data_dir), "path")
