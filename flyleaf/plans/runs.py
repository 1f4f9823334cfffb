"""Evaluation metrics for previous runs, computed from the prediction log and saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from flyleaf.jobs import reporting
from flyleaf.operators import bootstrap, confusion, prediction_log
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.tables import BLOCK_PREDICTIONS, RUN_REPORTS
from flyleaf.sources.text_files import read_text_files


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_log.count_confusion_by_run(
        BLOCK_PREDICTIONS.load(spark, data_dir)
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks for each (actual, predicted) pair observed in a run."""
    packed_df = prediction_log.pack_predictions(BLOCK_PREDICTIONS.load(spark, data_dir))
    return prediction_log.count_confusion_cells(packed_df, *prediction_log.RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense 3x3 confusion matrix for each run and block size."""
    return confusion.matrix_rows(_load_confusion_counts(spark, data_dir))


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five-line text report for each run and block size, and return its lines."""
    predictions_df = BLOCK_PREDICTIONS.load(spark, data_dir)
    return reporting.write_run_reports(
        predictions_df, new_scratch_path(spark, "reports")
    )


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's report file and read it back. Reports within a file are ordered by block size."""
    output_path = new_scratch_path(spark, "reports")
    reporting.write_run_reports(BLOCK_PREDICTIONS.load(spark, data_dir), output_path)
    run_id = regexp_extract("path", r"/run_id=(-?[0-9]+)/[^/]*\z", 1).cast("long")
    return read_text_files(spark, output_path).select(run_id.alias("run_id"), "text")


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and per-class recall and precision for each run and block size."""
    return confusion.compute_metrics(_load_confusion_counts(spark, data_dir))


def _select_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return (
        metrics_summary(spark, data_dir).filter(col("metric") == metric).drop("metric")
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block-level accuracy of each run."""
    return _select_metric(spark, data_dir, "accuracy").drop("class_name")


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class recall of each run."""
    return _select_metric(spark, data_dir, "recall")


def class_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-class precision of each run."""
    return _select_metric(spark, data_dir, "precision")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the majority-class baseline and report macro-averaged metrics."""
    return confusion.compare_to_baseline(_load_confusion_counts(spark, data_dir))


def worst_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books with the most misclassified blocks per run, which may have wrong section boundaries."""
    return prediction_log.rank_books_by_errors(BLOCK_PREDICTIONS.load(spark, data_dir))


def errors_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether errors cluster near section boundaries, where marker-based labels are least reliable."""
    return prediction_log.compute_error_rate_by_position(
        BLOCK_PREDICTIONS.load(spark, data_dir)
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's block-level fixes and regressions relative to the previous run."""
    return prediction_log.compare_runs(BLOCK_PREDICTIONS.load(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's accuracy by resampling books."""
    return bootstrap.accuracy_interval(BLOCK_PREDICTIONS.load(spark, data_dir))


def metrics_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall and precision from each valid saved report."""
    return reporting.summarize_reports(
        RUN_REPORTS.load(spark, data_dir), new_scratch_path(spark, "metrics")
    )
