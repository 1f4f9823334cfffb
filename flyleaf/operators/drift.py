"""Monitor delivered books for weekly drift from the markers and a fitted model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    trunc,
    when,
    zeroifnull,
)

from flyleaf.functions import sql
from flyleaf.functions.text import terms
from flyleaf.operators.scaling import (
    broadcast_if_small,
    lookup_join,
    materialize,
    top_n_per_group,
)
from flyleaf.operators.sections import STATUS_OK, segment_books, explode_sections
from flyleaf.operators.training import TermCounts
from flyleaf.settings import (
    DEFAULT_ARCHIVE,
    HEADER,
    LABELS,
    MODEL,
    Archive,
    ModelSettings,
)

_GROUP_KEYS = ["week_start", "label"]


def compute_weekly_drift(
    deliveries: DataFrame,
    model: TermCounts,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    n_rising: int = 10,
) -> DataFrame:
    """Return drift metrics per arrival week (``week_start``, a Monday) and class ``label``.

    Withdrawals are excluded. Every other delivery counts once in ``n_deliveries``, and by status in ``n_ok``
    or ``n_no_header``. Sections are aggregated by week and class. ``n_unseen`` is how many of their
    ``n_tokens`` the model has not seen in that class. ``divergence`` is the Jensen-Shannon divergence,
    from 0 to 1, between the weekly and model term distributions, or null if either is empty. ``rising``
    lists the terms whose relative frequency has increased most.
    """
    weekly_counts = materialize(_count_weekly_terms(deliveries, archive, settings))
    group_totals = materialize(_compute_group_totals(weekly_counts))

    with_model_counts = weekly_counts.filter("term IS NOT NULL").join(
        broadcast_if_small(model.table), "term", "left"
    )
    counts = lookup_join(
        with_model_counts,
        group_totals.select(*_GROUP_KEYS, "n_tokens"),
        _GROUP_KEYS,
        "term",
    ).selectExpr(
        *_GROUP_KEYS,
        "term",
        "n",
        "n_tokens",
        f"zeroifnull({sql.column_for_label('label', 'cnt')}) AS cnt",
        f"array({', '.join(f'{total}L' for total in model.totals)})[label] AS total",
    )
    metrics = group_totals.join(
        _compute_tv_distances(counts), _GROUP_KEYS, "left"
    ).join(_get_top_rising_terms(counts, n_rising), _GROUP_KEYS, "left")
    return metrics.withColumns(
        {"n_unseen": zeroifnull("n_unseen"), "rising": coalesce("rising", array())}
    )


def _count_weekly_terms(
    deliveries: DataFrame, archive: Archive, settings: ModelSettings
) -> DataFrame:
    """Count ``n`` per week, class, status and term. One null sentinel term per delivery counts deliveries by status."""
    books = deliveries.filter("NOT withdrawn").dropDuplicates(["delivery_id"])
    weekly = books.select(
        trunc(col("received_at").cast("date"), "week").alias("week_start"), "text"
    )
    sections = explode_sections(
        segment_books(weekly, archive), "week_start", "status", keep_rejected=True
    )
    tokens = terms(coalesce("text", lit("")), settings.min_length)
    tokens_with_sentinel = when(col("label") != HEADER, tokens).otherwise(
        array_append(tokens, lit(None))
    )
    exploded = sections.select(
        *_GROUP_KEYS, "status", explode(tokens_with_sentinel).alias("term")
    )
    return exploded.groupBy(*exploded.columns).agg(count("*").alias("n"))


def _compute_group_totals(weekly_counts: DataFrame) -> DataFrame:
    """Return a row for every week and class, with the week's delivery counts and the group's ``n_tokens``."""

    def sum_if(condition: str, name: str) -> Column:
        return expr(f"sum(IF({condition}, n, 0)) AS {name}")

    weekly_totals = weekly_counts.groupBy("week_start").agg(
        sum_if("term IS NULL", "n_deliveries"),
        *(
            sum_if(f"term IS NULL AND status = '{status}'", f"n_{status}")
            for status in (STATUS_OK, "no_header")
        ),
        array(
            *(sum_if(f"term IS NOT NULL AND label = {label}", "n") for label in LABELS)
        ).alias("sizes"),
    )
    per_label = weekly_totals.select(
        "*", posexplode("sizes").alias("label", "n_tokens")
    )
    return per_label.select(
        *_GROUP_KEYS, "n_deliveries", "n_ok", "n_no_header", "n_tokens"
    )


def _compute_tv_distances(counts: DataFrame) -> DataFrame:
    """Compute the Jensen-Shannon divergence and unseen token count per week and class.

    A term found only in the model contributes half its probability, so each week only needs
    to be joined to the terms it contains.
    """
    probabilities = counts.selectExpr(
        "*", "n / n_tokens AS p", "try_divide(cnt, total) AS q"
    )
    observed_contribution = (
        "sum(p * log2(2 * p / (p + q)) + IF(q > 0, q * log2(2 * q / (p + q)), 0))"
    )
    model_only_contribution = "try_divide(max(total) - sum(cnt), max(total))"
    return probabilities.groupBy(*_GROUP_KEYS).agg(
        expr("sum(IF(cnt = 0, n, 0)) AS n_unseen"),
        expr(
            f"({observed_contribution} + {model_only_contribution}) / 2 AS divergence"
        ),
    )


def _get_top_rising_terms(counts: DataFrame, limit: int) -> DataFrame:
    """Return the terms with the largest increase in relative frequency per week and class.

    Frequencies are compared over a common denominator, so ties are exact and are broken by term.
    """
    increase_expr = "CAST(n AS decimal(19)) * greatest(total, 1) - CAST(cnt AS decimal(19)) * n_tokens AS rise"
    top_terms = top_n_per_group(
        counts.selectExpr("*", increase_expr).filter("rise > 0"),
        _GROUP_KEYS,
        [desc("rise")],
        "term",
        limit,
    )
    return top_terms.groupBy(*_GROUP_KEYS).agg(
        expr("sort_array(collect_list(struct(place, term))).term AS rising")
    )
