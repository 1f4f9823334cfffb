"""Cluster bootstrap confidence intervals for accuracy, accounting for correlated blocks within a book."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from flyleaf.operators import resampling
from flyleaf.operators.prediction_log import RUN_KEYS, count_errors_by_book
from flyleaf.operators.scaling import repartition_for_compute, materialize
from flyleaf.operators.sequences import with_running_totals
from flyleaf.settings import MODEL


def accuracy_interval(
    log_df: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = MODEL.holdout.seed,
) -> DataFrame:
    """Compute ``n_books``, ``accuracy`` and a percentile bootstrap interval per run and block size.

    Each resample draws ``n_books`` books uniformly with replacement, regardless of the run's size.
    Books are indexed and bucketed into pages. A multinomial draw allocates the samples across pages,
    and each page then samples its own books, so no task holds an entire run. Every draw is seeded by
    its position, so the result is deterministic for a given prediction log.
    """
    book_errors_df = materialize(count_errors_by_book(log_df))
    runs_df = book_errors_df.groupBy(*RUN_KEYS).agg(
        count("*").alias("n_books"),
        expr("sum(n_blocks - n_wrong) / sum(n_blocks) AS accuracy"),
    )
    indexed_df = with_running_totals(
        book_errors_df.withColumn("one", lit(1)), RUN_KEYS, "book_id", "one"
    )
    paged_df = indexed_df.withColumn(
        "page", expr(f"before div {resampling.BOOKS_PER_PAGE}")
    )
    pages_df = (
        repartition_for_compute(paged_df, *RUN_KEYS, "page")
        .groupBy(*RUN_KEYS, "page", col("total").alias("n_books"))
        .agg(expr("sort_array(collect_list(struct(n_blocks, n_wrong))) AS books"))
        .withColumn("stream", shiftrightunsigned(xxhash64(lit(seed), *RUN_KEYS), 1))
    )
    resamples_df = (
        pages_df.mapInArrow(
            partial(resampling.resample_pages, n_resamples),
            resampling.RESAMPLE_SUMS_SCHEMA,
        )
        .groupBy(*RUN_KEYS, "resample")
        .agg(expr("sum(n_blocks - n_wrong) / sum(n_blocks) AS accuracy"))
    )
    tail_size = max(1, round(n_resamples * (1 - confidence) / 2))
    bounds_df = (
        resamples_df.groupBy(*RUN_KEYS)
        .agg(sort_array(collect_list("accuracy")).alias("sorted"))
        .select(
            *RUN_KEYS,
            element_at("sorted", tail_size).alias("acc_low"),
            element_at("sorted", -tail_size).alias("acc_high"),
        )
    )
    return runs_df.join(bounds_df, list(RUN_KEYS))
