"""Book lengths: filters, summaries, histograms and percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
    zeroifnull,
)

from flyleaf.functions.text import (
    has_bytes_for_words,
    is_in_length_band,
    too_long,
    too_short,
    word_count,
)
from flyleaf.operators.scaling import filter_without_pushdown, materialize
from flyleaf.operators.shelves import rollup_shelves
from flyleaf.settings import (
    CLASSIFY_BAND,
    HISTOGRAM_BANDS,
    HISTOGRAM_BINS,
    PAGE_COUNT_BAND,
    WORDS_PER_PAGE,
    LengthBand,
    require_positive,
)

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def with_word_count(books: DataFrame) -> DataFrame:
    """Add ``n_words``, the word count of each raw text."""
    return books.withColumn("n_words", word_count(col("text")))


def filter_with_word_count(
    books: DataFrame, band: LengthBand = CLASSIFY_BAND
) -> DataFrame:
    """Return the books whose raw word count is within the band, with ``n_words`` added."""
    candidates = books.filter(has_bytes_for_words(col("text"), band.low))
    return filter_without_pushdown(
        with_word_count(candidates), is_in_length_band(col("n_words"), band)
    )


def filter_by_length(books: DataFrame, band: LengthBand = CLASSIFY_BAND) -> DataFrame:
    """Return the same books as ``filter_with_word_count`` without computing full word counts."""
    text = col("text")
    candidates = books.filter(has_bytes_for_words(text, band.low))
    return filter_without_pushdown(
        candidates, ~too_short(text, band) & ~too_long(text, band)
    )


def _band_aggregates() -> list[Column]:
    n_words = col("n_words")
    in_page_count_band = is_in_length_band(n_words, PAGE_COUNT_BAND)
    return [
        count_if(is_in_length_band(n_words, CLASSIFY_BAND)).alias("n_in_band"),
        count_if(in_page_count_band).alias("n_paged"),
        F.sum(when(in_page_count_band, n_words)).alias("paged_words"),
    ]


_MEAN_PAGES = f"try_divide(paged_words, n_paged) / {WORDS_PER_PAGE} AS mean_pages"


def summarize_by_shelf(lengths: DataFrame) -> DataFrame:
    """Return the file count, in-band count and mean pages of books in ``PAGE_COUNT_BAND``, per shelf and overall."""
    shelves = lengths.groupBy("shelf").agg(
        count("*").alias("n_files"), *_band_aggregates()
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in shelves.columns[1:]]
    summary = rollup_shelves(shelves, *totals)
    return summary.selectExpr("scope", "shelf", "n_files", "n_in_band", _MEAN_PAGES)


def summarize_lengths(lengths: DataFrame) -> DataFrame:
    """Return one row of summary statistics for ``n_words``, where null marks a rejected entry."""
    stat_exprs = [
        "count(n_words) AS n_lengths",
        "count_if(n_words IS NULL) AS n_rejected",
        "min(n_words) AS min_words",
        "max(n_words) AS max_words",
    ]
    summary = lengths.agg(*map(expr, stat_exprs), *_band_aggregates())
    return summary.selectExpr(
        "n_lengths", "n_rejected", "min_words", "max_words", "n_in_band", _MEAN_PAGES
    )


def compute_histograms(
    lengths: DataFrame,
    bands: Mapping[str, LengthBand] = HISTOGRAM_BANDS,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram per band, with ``n_bins`` equal-width bins over its observed range. Empty bins are omitted.

    The input is scanned once to count books per distinct length. Both the bounds (one row per band)
    and the bins are derived from those counts.
    """
    require_positive("n_bins", n_bins)
    length_counts = materialize(
        lengths.groupBy("n_words").agg(count("*").alias("n_books"))
    )
    band_names = [
        when(is_in_length_band(col("n_words"), band), name)
        for name, band in bands.items()
    ]
    banded = length_counts.withColumn("band", explode(array(*band_names))).filter(
        "band IS NOT NULL"
    )
    bounds = banded.groupBy("band").agg(
        F.min("n_words").alias("low"), expr("max(n_words) - min(n_words) AS span")
    )
    bin_expr = f"int(least({n_bins - 1}, {n_bins} * (n_words - low) div greatest(span, 1))) AS bin"
    return (
        banded.join(broadcast(bounds), "band")
        .groupBy("band", "low", "span", expr(bin_expr))
        .agg(F.sum("n_books").alias("n_books"))
        .selectExpr(
            "band",
            "bin",
            f"low + bin * span / {n_bins} AS bin_from",
            f"low + (bin + 1) * span / {n_bins} AS bin_to",
            "n_books",
        )
    )


def estimate_percentiles(
    lengths: DataFrame, percents: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Return ``(pct, n_lengths, n_words)`` from a mergeable sketch, with relative rank error at most ``1 / accuracy``."""
    approx_percentiles = lengths.agg(
        count("n_words").alias("n_lengths"),
        percentile_approx("n_words", [pct / 100 for pct in percents], accuracy).alias(
            "found"
        ),
    )
    exploded = approx_percentiles.select(
        "*", posexplode(lit(list(percents))).alias("nth", "pct")
    )
    return exploded.selectExpr("pct", "n_lengths", "found[nth] AS n_words")
