"""Refine the word model on unlabelled passages using expectation maximisation (EM)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from flyleaf.functions.text import lower_case, terms
from flyleaf.operators.lookup import TermLookup, log_prob_exprs
from flyleaf.operators.scaling import materialize
from flyleaf.operators.scoring import (
    term_columns,
    explode_token_groups,
    with_posteriors,
)
from flyleaf.operators.splits import get_unlabelled_passages
from flyleaf.operators.training import (
    LABEL_CONDITIONS,
    TermCounts,
    merge_term_counts,
    count_terms,
)
from flyleaf.settings import BLOCK_SIZE, LABELS, MODEL, ModelSettings, require_positive


def _count_labelled_terms(passages: DataFrame, settings: ModelSettings) -> TermCounts:
    """Count terms per class in the labelled passages.

    Terms absent from the unlabelled passages only affect the class totals. They are collapsed into
    one row with a null term, so that later iterations neither shuffle nor broadcast them.
    """
    tokens = terms(lower_case("text"), settings.min_length)
    counts = count_terms(passages, tokens, [*LABEL_CONDITIONS, "label IS NULL"])
    *label_count_cols, unlabelled_count_col = counts.columns[1:]
    pooled_counts = counts.selectExpr(
        f"IF({unlabelled_count_col} > 0, term, NULL) AS term", *label_count_cols
    )
    return TermCounts.store(merge_term_counts(pooled_counts))


def estimate_class_weights(
    passages: DataFrame,
    settings: ModelSettings = MODEL,
    n_passes: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the mean class posteriors of each unlabelled passage with a full block after ``n_passes`` EM iterations.

    Each iteration computes the posteriors of every unlabelled block, then adds its posterior-weighted
    token counts to the labelled counts for the next iteration. Fractional counts can be tiny, so here
    the floor is a lower bound on every probability.
    """
    require_positive("n_passes", n_passes)
    term_cols = term_columns(block_size)
    tokens = terms(col("text"), settings.min_length)
    blocks = materialize(
        explode_token_groups(get_unlabelled_passages(passages), tokens, block_size)
    )
    labelled_counts = _count_labelled_terms(passages, settings)
    floored_logliks = {
        f"loglik_{c}": f"greatest(log_{c}, {math.log(settings.floor)!r}D)"
        for c in LABELS
    }

    def compute_posteriors(model: TermCounts) -> DataFrame:
        return with_posteriors(
            TermLookup(model, log_prob_exprs(model), floored_logliks).add_to(
                blocks, term_cols
            )
        )

    block_posteriors = compute_posteriors(labelled_counts)
    for _ in range(n_passes - 1):
        soft_counts = block_posteriors.selectExpr(
            f"stack({block_size}, {', '.join(term_cols)}) AS term",
            *(f"post_{c} AS cnt_{c}" for c in LABELS),
        )
        block_posteriors = compute_posteriors(
            TermCounts.store(merge_term_counts(labelled_counts.table, soft_counts))
        )
    mean_posteriors = [avg(f"post_{label}").alias(f"share_{label}") for label in LABELS]
    return block_posteriors.groupBy("passage_id").agg(
        count("*").alias("n_blocks"), *mean_posteriors
    )
