"""Expressions for predictions and posteriors from log-likelihoods, and for ratios of counts.

Scores are given as SQL expressions, usually just column names, one per class in label order.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from flyleaf.functions.sql import greatest
from flyleaf.settings import FOOTER


def unique_argmax(scores: Sequence[str], n_tokens: int | str) -> Column:
    """Return the class with the strictly highest score, or null on a tie.

    A score is a sum of ``n_tokens`` logarithms, so equal products, such as 2 * 3 and 1 * 6, can
    give sums that differ by floating-point error. The margin must therefore exceed the worst-case
    rounding error of the sum, which also makes the result independent of summation order.
    """
    tolerance = f"(({n_tokens}) + 4) * {2 * sys.float_info.epsilon!r}D"
    cases = []
    for label, score in enumerate(scores):
        max_other_score = greatest([*scores[:label], *scores[label + 1 :]])
        cases.append(
            f"WHEN ({score}) * (1 + {tolerance}) - {tolerance} > {max_other_score} THEN {label}"
        )
    return expr(f"CASE {' '.join(cases)} END")


def predict(
    scores: Sequence[str], n_tokens: int | str, tie_label: int = FOOTER
) -> Column:
    """Return the top-scoring class, or ``tie_label`` on a tie, even if it is not one of the tied classes."""
    return coalesce(unique_argmax(scores, n_tokens), lit(tie_label))


def posteriors(scores: Sequence[str]) -> list[Column]:
    """Return the posterior of each class as a softmax, subtracting the maximum score to avoid underflow."""
    likelihoods = [f"exp({score} - {greatest(scores)})" for score in scores]
    return [
        expr(f"{likelihood} / ({' + '.join(likelihoods)})")
        for likelihood in likelihoods
    ]


def rounded_ratio(dividend: str, divisor: str, decimals: int = 3) -> Column:
    """Return the ratio of two counts, rounded half up in exact arithmetic, or null if the divisor is 0."""
    scale = 10**decimals
    numerator = f"CAST({dividend} AS decimal(20, 0)) * {2 * scale} + {divisor}"
    return expr(f"(({numerator}) div nullif(2 * {divisor}, 0)) / {scale}D")
