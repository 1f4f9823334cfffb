"""Extract the story from a raw book, preserving its formatting and cutting only at paragraph boundaries."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
)

from flyleaf.operators.lookup import build_log_likelihood_lookup
from flyleaf.operators.scaling import (
    broadcast_if_small,
    repartition_for_compute,
    materialize,
)
from flyleaf.operators.scoring import score_raw_texts
from flyleaf.operators.sections import label_sections
from flyleaf.operators.training import TermCounts, fit
from flyleaf.settings import DEFAULT_ARCHIVE, BODY, MODEL, Archive, ModelSettings

# Matches non-empty text through the next run of two or more line breaks, or to the end of the input.
_PARAGRAPH_PATTERN = r"(?=(?s:.))(?:[^\r\n]++|(?>\r\n?|\n)(?![\r\n]))*+[\r\n]*"


def split_paragraphs(text: Column) -> Column:
    """Split raw text after each run of two or more line breaks (CRLF, CR or LF), preserving every character."""
    return regexp_extract_all(text, lit(_PARAGRAPH_PATTERN), 0)


def fit_story_model(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
) -> TermCounts:
    """Fit two word distributions on all usable books: 0 for headers and footers, and 1 for bodies."""
    return fit(
        label_sections(books.select("text"), archive),
        settings,
        (f"label != {BODY}", f"label = {BODY}"),
    )


def extract_readable_stories(
    books: DataFrame, model: TermCounts, settings: ModelSettings = MODEL
) -> DataFrame:
    """Return each raw book's ``n_paragraphs`` and its ``story``, the paragraphs in ``[story_from, story_to)``.

    The span maximizes the book's likelihood, with the text before and after it treated as boilerplate,
    and may be empty. Ties are broken by earliest start, then latest end, so a text without tokens is
    returned whole. Characters are preserved, and books are not filtered by length or missing markers.
    A null text produces nulls.
    """
    # Join on a hash, which is shorter than the path, so that more books' spans fit in a broadcast.
    texts = books.select(
        "path",
        unhex(sha2("path", 256)).alias("book"),
        make_valid_utf8("text").alias("text"),
    )
    spans = materialize(
        _find_max_likelihood_spans(_score_paragraphs(texts, model, settings))
    )
    byte_slice = expr(
        "string(substring(binary(text), bytes_from + 1, bytes_to - bytes_from))"
    )
    slice_start = col("story_from") + 1
    slice_length = col("story_to") - col("story_from")
    story = coalesce(
        byte_slice,
        array_join(
            F.slice(split_paragraphs(col("text")), slice_start, slice_length), ""
        ),
    )
    joined = texts.join(broadcast_if_small(spans), "book", "left")
    return joined.select(
        "path", "n_paragraphs", "story_from", "story_to", story.alias("story")
    )


def _score_paragraphs(
    texts: DataFrame, model: TermCounts, settings: ModelSettings
) -> DataFrame:
    """Return the log-likelihoods and byte size of the paragraph before each zero-based boundary ``cut``.

    Rows with the same path are aggregated as one book, whose paragraph sizes are then ambiguous.
    """
    paragraphs = texts.select(
        "book",
        posexplode(array_prepend(split_paragraphs(col("text")), "")).alias(
            "cut", "text"
        ),
    )
    with_sizes = paragraphs.withColumn("n_bytes", octet_length("text"))
    scores = score_raw_texts(
        with_sizes,
        settings.min_length,
        build_log_likelihood_lookup(model, settings.floor),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "loglik_0", "loglik_1", "n_bytes")
    ]
    return (
        repartition_for_compute(scores, "book")
        .groupBy("book", "cut")
        .agg(*sum_exprs, count("*").alias("n_rows"))
    )


def _find_max_likelihood_spans(scores: DataFrame) -> DataFrame:
    """Find the maximum subarray of story-to-boilerplate log-likelihood ratios, as paragraph and byte offsets.

    Sums that differ by less than their floating-point error are treated as ties. Each window
    partition is bounded, because it holds one book, which was a single input row.
    """
    book_window = Window.partitionBy("book")
    cut = col("cut")
    cum_log_ratio = col("lead")
    suffix_max = col("peak")
    n_additions = F.max("n_tokens").over(book_window) + count("*").over(book_window) + 4
    magnitude = -F.sum(col("loglik_0") + col("loglik_1")).over(book_window)
    running_totals = scores.select(
        "book",
        cut.cast("long").alias("cut"),
        when(
            F.max("n_rows").over(book_window) == 1,
            F.sum("n_bytes").over(book_window.orderBy(cut)),
        ).alias("offset"),
        F.sum(col("loglik_1") - col("loglik_0"))
        .over(book_window.orderBy(cut))
        .alias("lead"),
        (2 * sys.float_info.epsilon * n_additions * magnitude).alias("error"),
    )
    with_suffix_max = running_totals.withColumn(
        "peak", F.max(cum_log_ratio).over(book_window.orderBy(cut.desc()))
    )
    is_best = suffix_max - cum_log_ratio >= F.max(suffix_max - cum_log_ratio).over(
        book_window
    ) - col("error")
    start = F.min(when(col("is_best"), struct(cut, suffix_max, "offset"))).over(
        book_window
    )
    with_start = with_suffix_max.withColumn("is_best", is_best).withColumn(
        "start", start
    )
    is_end = cum_log_ratio >= col("start.peak") - col("error")
    return with_start.groupBy("book").agg(
        F.max(cut).alias("n_paragraphs"),
        F.min("start.cut").alias("story_from"),
        F.max(when(is_end, cut)).alias("story_to"),
        F.min("start.offset").alias("bytes_from"),
        F.max(when(is_end, col("offset"))).alias("bytes_to"),
    )
