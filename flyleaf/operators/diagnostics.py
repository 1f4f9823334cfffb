"""Model diagnostics: unseen terms, misclassifications and calibration."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, expr, greatest, when

from flyleaf.functions.decisions import unique_argmax, predict
from flyleaf.functions.sql import column_for_label
from flyleaf.functions.text import lower_case, terms
from flyleaf.operators.lookup import SCORE_COLUMNS, build_log_likelihood_lookup
from flyleaf.operators.scaling import build_parameter_grid, top_n_per_group
from flyleaf.operators.scoring import (
    count_predictions,
    score_texts,
    term_columns,
    explode_token_groups,
    with_posteriors,
)
from flyleaf.operators.tokens import split_into_equal_chunks
from flyleaf.operators.training import TermCounts
from flyleaf.settings import (
    BLOCK_SIZE,
    BODY,
    CHUNKS_PER_BOOK,
    FOOTER,
    HEADER,
    LABELS,
    MODEL,
    ModelSettings,
)


def _probability_bin(probability: str, n_bins: int) -> str:
    """Return SQL for ``floor(probability * n_bins)``, with the probability first rounded to six decimals."""
    return f"int(floor(({probability}) * 1e6 + 0.5D) * {n_bins} div 1000000)"


def unseen_terms_and_ties(
    test: DataFrame,
    model: TermCounts,
    settings: ModelSettings = MODEL,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Count unseen tokens, which get the floor probability, and tied blocks for each ``actual`` class."""
    lookup = build_log_likelihood_lookup(model, settings.floor)
    counters = {
        "n_tokens": "1",
        "unseen_own": f"int({column_for_label('actual', 'log')} IS NULL)",
        "unseen_all": f"int(coalesce({', '.join(lookup.per_term)}) IS NULL)",
    }
    token_groups = explode_token_groups(
        test, terms(col("text"), settings.min_length), block_size, keep_rest=True
    )
    lookup_with_counters = replace(lookup, per_token={**lookup.per_token, **counters})
    scored = lookup_with_counters.add_to(
        token_groups, term_columns(block_size), keep_terms=False
    )
    agg_exprs = [
        *(f"zeroifnull(sum({name})) AS {name}" for name in counters),
        f"count_if(n_tokens = {block_size}) AS n_blocks",
        f"count_if(unseen_all = {block_size}) AS blind_blocks",
        f"count_if(n_tokens = {block_size} AND winner IS NULL) AS tied_blocks",
    ]
    return (
        scored.select(
            "actual",
            *counters,
            unique_argmax(SCORE_COLUMNS, block_size).alias("winner"),
        )
        .unionByName(
            build_parameter_grid(test.sparkSession, actual=LABELS),
            allowMissingColumns=True,
        )
        .groupBy("actual")
        .agg(*map(expr, agg_exprs))
    )


def confident_errors(
    test: DataFrame, model: TermCounts, settings: ModelSettings = MODEL, limit: int = 20
) -> DataFrame:
    """Return the misclassified passages with the largest log-likelihood margin per ``(actual, predicted)`` pair."""
    tokens = terms(col("text"), settings.min_length)
    margin = f"{column_for_label('predicted', 'loglik')} - {column_for_label('actual', 'loglik')}"
    errors = (
        score_texts(test, tokens, build_log_likelihood_lookup(model, settings.floor))
        .withColumn("predicted", unique_argmax(SCORE_COLUMNS, "n_tokens"))
        .filter("predicted != actual")
        .selectExpr("*", f"{margin} AS margin", f"round({margin}, 3) AS rounded")
    )
    top_errors = top_n_per_group(
        errors, ["actual", "predicted"], [desc("rounded")], "passage_id", limit
    )
    return top_errors.select(
        "actual", "predicted", "place", "passage_id", "n_tokens", "margin"
    )


def calibration(blocks: DataFrame, n_bins: int = 20) -> DataFrame:
    """Return the block count, correct count and mean confidence per predicted class and confidence bin."""
    return (
        with_posteriors(blocks)
        .withColumn("confidence", greatest(*(f"post_{label}" for label in LABELS)))
        .groupBy(
            "predicted",
            expr(
                f"least({n_bins - 1}, {_probability_bin('confidence', n_bins)}) AS bin"
            ),
        )
        .agg(
            count("*").alias("n_blocks"),
            expr("count_if(actual = predicted) AS n_correct"),
            avg("confidence").alias("mean_confidence"),
        )
    )


def threshold_curve(blocks: DataFrame) -> DataFrame:
    """Compute boilerplate removal counts, precision and recall at each confidence threshold from 0% to 100%.

    Blocks are pre-aggregated into one-percent bins, so the curve is computed from at most 202 counts.
    """
    grouped = blocks.transform(with_posteriors).groupBy(
        expr(f"{_probability_bin(f'post_{HEADER} + post_{FOOTER}', 100)} AS reached"),
        expr(f"actual = {BODY} AS story"),
    )
    zero_count_row = blocks.sparkSession.sql(
        "SELECT 0 AS reached, true AS story, 0L AS count"
    )
    count_exprs = [
        "sum(IF(NOT story AND reached >= threshold, count, 0)) AS boilerplate_removed",
        "sum(IF(NOT story AND reached < threshold, count, 0)) AS boilerplate_kept",
        "sum(IF(story AND reached >= threshold, count, 0)) AS story_removed",
        "sum(IF(story AND reached < threshold, count, 0)) AS story_kept",
    ]
    return (
        grouped.count()
        .unionByName(zero_count_row)
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold")
        .groupBy("threshold")
        .agg(*map(expr, count_exprs))
        .selectExpr(
            "*",
            "try_divide(boilerplate_removed, boilerplate_removed + story_removed) AS removal_precision",
            "try_divide(boilerplate_removed, boilerplate_removed + boilerplate_kept) AS removal_recall",
        )
    )


def chunk_profile(
    books: DataFrame,
    model: TermCounts,
    settings: ModelSettings = MODEL,
    n_chunks: int = CHUNKS_PER_BOOK,
) -> DataFrame:
    """For each chunk position, count the chunks predicted as each class and the chunks with no tokens."""
    chunks = split_into_equal_chunks(books.select("path", "text"), n_chunks)
    texts = chunks.select("path", "chunk_idx", lower_case("chunk").alias("text"))
    tokens = terms(col("text"), settings.min_length)
    predicted = when(col("n_tokens") > 0, predict(SCORE_COLUMNS, "n_tokens"))
    classified = score_texts(
        texts, tokens, build_log_likelihood_lookup(model, settings.floor)
    ).select("chunk_idx", "n_tokens", predicted.alias("predicted"))
    positions = build_parameter_grid(books.sparkSession, chunk_idx=range(n_chunks))
    return count_predictions(
        classified, positions, expr("count_if(n_tokens = 0) AS n_blank")
    )
