"""Book length statistics for other collections, computed from their word-count dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flyleaf.jobs import reporting
from flyleaf.operators import lengths
from flyleaf.plans import inputs
from flyleaf.sources.folders import new_scratch_path
from flyleaf.sources.length_dumps import parse_length_dumps


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of lengths, the number of books in the accepted band and their mean page count."""
    return reporting.profile_lengths(
        inputs.load_length_dumps(spark, data_dir), new_scratch_path(spark, "profile")
    )


def length_histogram_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 500-bin length histograms, overall and within four overlapping bands."""
    return lengths.compute_histograms(
        parse_length_dumps(inputs.load_length_dumps(spark, data_dir))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nine percentiles of book length, to help choose the bounds of the length filter."""
    return lengths.estimate_percentiles(
        parse_length_dumps(inputs.load_length_dumps(spark, data_dir))
    )
