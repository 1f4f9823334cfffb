"""Reporting jobs for prediction logs, saved reports and length dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from flyleaf.operators import confusion, lengths
from flyleaf.operators.prediction_log import count_confusion_by_run
from flyleaf.operators.scaling import materialize, temporary_table
from flyleaf.settings import require_positive
from flyleaf.sources.folders import new_output
from flyleaf.sources.length_dumps import parse_length_dumps
from flyleaf.sources.reports import parse_reports, build_report_lines, write_reports
from flyleaf.sources.tables import read_parquet_like


def write_run_reports(
    prediction_log: DataFrame, output_dir: str, max_files: int = 1
) -> DataFrame:
    """Write each run's reports to ``run_id=<id>`` under a new directory and return the report lines."""
    require_positive("max_files", max_files)
    with new_output(prediction_log.sparkSession, output_dir) as staging_dir:
        confusion_counts = materialize(count_confusion_by_run(prediction_log))
        write_reports(confusion_counts, staging_dir, max_files, folder_per="run_id")
    return build_report_lines(confusion_counts)


def summarize_reports(report_files: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``metrics`` for valid report files, and list the rest in the ``invalid`` table."""
    with new_output(report_files.sparkSession, output_dir) as staging_dir:
        parsed_reports = materialize(parse_reports(report_files))
        valid_reports = parsed_reports.filter("problem IS NULL").drop("problem")
        metrics = confusion.compute_metrics(valid_reports).select(
            "path", "metric", "class_name", "block_size", "value"
        )
        metrics.write.parquet(str(staging_dir / "metrics"))
        parsed_reports.filter("problem IS NOT NULL").select(
            "path", "problem"
        ).write.parquet(str(staging_dir / "invalid"))
    return read_parquet_like(metrics, f"{output_dir}/metrics")


def profile_lengths(dumps: DataFrame, output_dir: str) -> DataFrame:
    """Write ``lengths`` (CSV), ``rejected`` and ``histograms``, and return a single-row summary.

    The dumps are parsed once into a temporary table, with one column for valid lengths and one
    for rejected entries.
    """
    rejected_col = when(col("n_words").isNull(), struct("path", "entry")).alias(
        "rejected"
    )
    parsed_dumps = parse_length_dumps(dumps).select("n_words", rejected_col)
    with new_output(dumps.sparkSession, output_dir) as staging_dir, temporary_table(
        parsed_dumps
    ) as entries:
        valid_lengths = entries.filter("n_words IS NOT NULL").select("n_words")
        valid_lengths.write.csv(str(staging_dir / "lengths"), header=True)
        entries.filter("n_words IS NULL").select("rejected.*").write.parquet(
            str(staging_dir / "rejected")
        )
        lengths.compute_histograms(valid_lengths).write.parquet(
            str(staging_dir / "histograms")
        )
        return materialize(lengths.summarize_lengths(entries))
