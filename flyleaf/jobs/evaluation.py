"""Evaluation jobs that segment raw books, train and test a model, and write confusion reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, split, when

from flyleaf.functions.decisions import predict
from flyleaf.functions.text import terms
from flyleaf.operators import confusion
from flyleaf.operators.lookup import SCORE_COLUMNS, build_log_likelihood_lookup
from flyleaf.operators.scaling import materialize, temporary_table
from flyleaf.operators.scoring import score_blocks
from flyleaf.operators.sections import segment_books, explode_sections
from flyleaf.operators.splits import split_books
from flyleaf.operators.training import TermCounts, count_terms
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    BLOCK_SIZE,
    MODEL,
    SWEEP_BLOCK_SIZES,
    Archive,
    ModelSettings,
    require_positive,
)
from flyleaf.sources.folders import StoragePath, new_output
from flyleaf.sources.reports import write_reports


def evaluate_books(
    books: DataFrame,
    block_sizes: Sequence[int] = (BLOCK_SIZE,),
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    rejected_dir: str | StoragePath | None = None,
) -> DataFrame:
    """Train on marker-delimited sections and return the test set's confusion counts per block size.

    Each book is segmented once, directly from the scan. Training materialises only term counts.
    Test tokens are materialised only if they are reused: for several block sizes, or to write the
    ``(path, status)`` of rejected books to ``rejected_dir``.
    """
    for size in block_sizes:
        require_positive("block_size", size)
    splits = split_books(books.select("path", "text"), archive, settings.holdout)
    train_df, test_df = (
        _tokenise_sections(split_df, archive, settings) for split_df in splits
    )
    model, rejected_df = _fit_and_list_rejected(train_df)

    def compute_confusion_counts(
        sections: DataFrame, is_materialized: bool
    ) -> DataFrame:
        tokens_df = sections.selectExpr("path", "label AS actual", "text")
        blocks = score_blocks(
            tokens_df,
            col("text"),
            build_log_likelihood_lookup(model, settings.floor),
            block_sizes,
            is_materialized,
        )
        predictions = blocks.withColumn(
            "predicted", predict(SCORE_COLUMNS, "block_size")
        )
        return materialize(
            confusion.confusion_counts_grid(predictions, block_size=block_sizes)
        )

    if len(block_sizes) == 1 and not rejected_dir:
        return compute_confusion_counts(test_df, is_materialized=False)
    with temporary_table(test_df) as materialized_df:
        if rejected_dir:
            rejected_df.union(
                materialized_df.filter("label IS NULL").select("path", "status")
            ).write.parquet(str(rejected_dir))
        return compute_confusion_counts(materialized_df, is_materialized=True)


def _tokenise_sections(
    books: DataFrame, archive: Archive, settings: ModelSettings
) -> DataFrame:
    """Return ``(path, status, label, text)`` with ``text`` tokenised. A rejected book has one row with a null label."""
    sections = explode_sections(
        segment_books(books, archive), "path", "status", keep_rejected=True
    )
    return sections.withColumn("text", terms(col("text"), settings.min_length))


def _fit_and_list_rejected(sections: DataFrame) -> tuple[TermCounts, DataFrame]:
    """Fit a model and list the rejected books in a single pass.

    Each rejected book is encoded as a sentinel token, ``<status> <path>``, and counted with the real
    tokens. Real tokens never contain a space, so the sentinels can be separated out afterwards.
    """
    tokens = when(
        col("label").isNull(), array(concat_ws(" ", "status", "path"))
    ).otherwise(col("text"))
    counts = materialize(count_terms(sections, tokens))
    is_sentinel = col("term").contains(" ")
    sentinel_parts = split("term", " ", 2)
    rejected_df = counts.filter(is_sentinel).select(
        sentinel_parts[1].alias("path"), sentinel_parts[0].alias("status")
    )
    return TermCounts.measure(counts.filter(~is_sentinel)), rejected_df


def train_and_evaluate(
    books: DataFrame,
    output: str,
    max_files: int = 1,
    block_size: int = BLOCK_SIZE,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Write ``report`` (text) and ``rejected`` (Parquet) to a new directory; return the confusion matrix."""
    require_positive("max_files", max_files)
    with new_output(books.sparkSession, output) as output_dir:
        confusion_counts = evaluate_books(
            books, [block_size], archive, settings, output_dir / "rejected"
        )
        write_reports(confusion_counts, output_dir / "report", max_files)
    return confusion.matrix_rows(confusion_counts)


def sweep_block_sizes(
    books: DataFrame,
    output: str,
    block_sizes: Sequence[int] = SWEEP_BLOCK_SIZES,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> DataFrame:
    """Write ``reports`` (one directory per block size), ``metrics`` and ``rejected``; return the metrics."""
    with new_output(books.sparkSession, output) as output_dir:
        confusion_counts = evaluate_books(
            books, block_sizes, archive, settings, output_dir / "rejected"
        )
        metrics_df = confusion.compute_metrics(confusion_counts)
        metrics_df.write.parquet(str(output_dir / "metrics"))
        write_reports(confusion_counts, output_dir / "reports", folder_per="block_size")
    return metrics_df
