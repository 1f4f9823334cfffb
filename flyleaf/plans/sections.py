"""Queries that split the corpus into headers, bodies and footers, and audit the section boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.jobs import stripping
from flyleaf.operators import sections, templates, training
from flyleaf.plans import inputs
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.tables import HOLDOUT_KEYS


def extract_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's header, ending at its highest-priority marker."""
    return sections.extract_headers(inputs.books(spark, data_dir))


def extract_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's footer, starting at the first marker near the end of the text."""
    return sections.extract_footers(inputs.books(spark, data_dir))


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each book's text up to and including its last header marker."""
    return sections.drop_headers(inputs.books(spark, data_dir))


def drop_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each book's text from its closing marker onwards."""
    return sections.drop_footers(inputs.books(spark, data_dir))


def punctuated_header_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the header end and body start offsets in punctuated text, also matching asterisk banners."""
    return sections.punctuated_header_cuts(inputs.books(spark, data_dir))


def punctuated_footer_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the body end and footer start offsets in punctuated text, also matching the file-name notice."""
    return sections.punctuated_footer_cuts(inputs.books(spark, data_dir))


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body of each valid book and the rejection reason for every other file."""
    return stripping.strip_corpus(
        inputs.books(spark, data_dir), new_scratch_path(spark, "stories")
    )


def label_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid book into three labelled examples: header, body and footer."""
    return stripping.write_sections(
        inputs.books(spark, data_dir), new_scratch_path(spark, "sections")
    )


def split_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled sections into training and test sets using the manually maintained holdout keys."""
    books_df = inputs.books(spark, data_dir)
    test_keys_df = HOLDOUT_KEYS.load(spark, data_dir)
    return stripping.write_split_sections(
        books_df, test_keys_df, new_scratch_path(spark, "split")
    )


def section_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gaps and overlaps between the sections of each valid book."""
    return sections.section_coverage(inputs.books(spark, data_dir))


def marker_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which markers determine the section boundaries and the resulting section lengths."""
    return sections.marker_usage(inputs.books(spark, data_dir))


def shelf_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid file counts, rejection reasons and retained body length per shelf."""
    return sections.summarize_shelf_yield(inputs.books(spark, data_dir))


def header_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching template, if any, and the marker for each book's header and footer."""
    return templates.assign_templates(inputs.books(spark, data_dir))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.1% of all header, body or footer tokens.

    ``est_cnt`` exceeds the true count by less than 0.02% of ``class_tokens``, which is exact.
    """
    return training.find_frequent_terms(
        sections.label_sections(inputs.books(spark, data_dir))
    )
