"""Join tokens to a vocabulary of any size without shuffling the frequent terms.

The vocabulary grows with the corpus, while most tokens are repeats of a few terms. It is therefore
measured first, and broadcast in full if it fits the size limit. Otherwise only the most frequent
terms are broadcast, and the unmatched tokens are shuffle-joined with the remaining terms. That join
is salted, so even a term that is frequent only in the scored texts cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from flyleaf.operators.scaling import (
    ROW_OVERHEAD_BYTES,
    get_max_broadcast_bytes,
    materialize,
    salted_lookup_join,
)
from flyleaf.operators.training import TermCounts, get_count_columns
from flyleaf.settings import LABELS, MODEL

SCORE_COLUMNS = tuple(f"loglik_{label}" for label in LABELS)

_ARRAY_HEADER_BYTES = 24


@dataclass(frozen=True)
class TermLookup:
    """Defines the values to look up for each token.

    ``per_term`` maps column names to SQL expressions over the counts. They are evaluated once per
    term and produce one number per distribution. ``per_token`` maps column names to SQL expressions
    over those values (null for an unknown term) and the token's own row.
    """

    counts: TermCounts
    per_term: Mapping[str, str]
    per_token: Mapping[str, str]

    @property
    def _row_bytes(self) -> int:
        """Size of a vocabulary entry excluding the term: one number per distribution, possibly in an array."""
        return ROW_OVERHEAD_BYTES + _ARRAY_HEADER_BYTES + 8 * len(self.counts.totals)

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the whole vocabulary can be broadcast. The hash table stores each term twice."""
        size_bytes = self.counts.n_terms * self._row_bytes + 2 * self.counts.term_bytes
        return size_bytes <= get_max_broadcast_bytes(self.counts.table.sparkSession)

    @cached_property
    def _is_common(self) -> str:
        """SQL predicate selecting the most frequent terms that fit the broadcast limit, by log2 frequency bucket."""
        table = self.counts.table
        bucket_expr = f"floor(log2(1 + {' + '.join(get_count_columns(table))}))"
        bucket_size = expr(
            f"sum({self._row_bytes} + 2 * zeroifnull(octet_length(term)))"
        )
        remaining_bytes = get_max_broadcast_bytes(table.sparkSession)
        for bucket, n_bytes in sorted(
            table.groupBy(expr(bucket_expr)).agg(bucket_size).collect(), reverse=True
        ):
            remaining_bytes -= n_bytes
            if remaining_bytes < 0:
                return f"{bucket_expr} > {bucket}"
        return "true"

    def _entries(self, condition: str) -> DataFrame:
        value_exprs = [f"{sql} AS {name}" for name, sql in self.per_term.items()]
        return self.counts.table.filter(condition).selectExpr(
            "term AS _entry", *value_exprs
        )

    def _add_broadcast(self, df: DataFrame, term_columns: Sequence[str]) -> DataFrame:
        """Sum the values from the broadcast join, and record unmatched terms in ``_missed_*`` columns."""
        entries = broadcast(
            self._entries("true" if self.fits_broadcast else self._is_common)
        )
        passthrough_columns, sum_prefixes = list(df.columns), dict.fromkeys(
            self.per_token, ""
        )
        for i, term_column in enumerate(term_columns):
            null_check_column = term_column if self.fits_broadcast else "_entry"
            sum_exprs = [
                f"{sum_prefixes[name]}IF({null_check_column} IS NULL, 0, {sql}) AS {name}"
                for name, sql in self.per_token.items()
            ]
            df = df.join(entries, expr(f"{term_column} = _entry"), "left")
            df = df.selectExpr(
                *passthrough_columns,
                f"IF(_entry IS NULL, {term_column}, NULL) AS _missed_{i}",
                *sum_exprs,
            )
            passthrough_columns.append(f"_missed_{i}")
            sum_prefixes = {name: f"{name} + " for name in self.per_token}
        return df

    def _add_rare(
        self, probed: DataFrame, keys: Sequence[str], missed_columns: Sequence[str]
    ) -> DataFrame:
        """Complete the rows with unmatched terms, using a salted join on those tokens only."""
        tokens = probed.selectExpr(
            *keys,
            *self.per_token,
            f"explode(array({', '.join(missed_columns)})) AS _entry",
        )
        rare_entries = self._entries(f"NOT ({self._is_common})")
        joined = salted_lookup_join(
            tokens.filter("_entry IS NOT NULL"), rare_entries, ["_entry"], salt_by=keys
        )
        token_exprs = self.per_token.items()
        if len(missed_columns) == 1:
            return joined.selectExpr(
                *keys, *(f"{sql} AS {name}" for name, sql in token_exprs)
            )
        sum_exprs = [
            expr(f"min({name}) + sum({sql}) AS {name}") for name, sql in token_exprs
        ]
        return joined.groupBy(*keys).agg(*sum_exprs)

    def add_to(
        self,
        df: DataFrame,
        term_columns: Sequence[str] = ("term",),
        keep_terms: bool = True,
    ) -> DataFrame:
        """Add a column for each ``per_token`` value, summed over the row's non-null ``term_columns``.

        The retained columns must uniquely identify each row.
        """
        keys = [name for name in df.columns if keep_terms or name not in term_columns]
        probed = self._add_broadcast(df, term_columns)
        if self.fits_broadcast:
            return probed.select(*keys, *self.per_token)
        missed_columns = [f"_missed_{i}" for i in range(len(term_columns))]
        # Several branches read these rows, so materialize to avoid repeating the tokenization and broadcast join.
        probed = materialize(probed.select(*keys, *missed_columns, *self.per_token))
        matched = probed.filter(
            f"coalesce({', '.join(missed_columns)}) IS NULL"
        ).select(*keys, *self.per_token)
        return matched.unionByName(self._add_rare(probed, keys, missed_columns))


def log_prob_exprs(counts: TermCounts) -> dict[str, str]:
    """Return SQL for ``log_0``, ``log_1``, ...: a term's log-probability in each distribution that contains it."""
    return {f"log_{i}": f"ln({counts.share(i)})" for i in range(len(counts.totals))}


def log_prob_array_expr(counts: TermCounts) -> dict[str, str]:
    """Return SQL for ``logs``: the log-probabilities as one array, which each row can index by its model."""
    return {"logs": f"array({', '.join(log_prob_exprs(counts).values())})"}


def model_log_prob_expr(model_column: str, label: int) -> str:
    """Return SQL for the element of ``logs`` that belongs to ``label`` and the model index in ``model_column``."""
    return f"get(logs, {model_column} * {len(LABELS)} + {label})"


def build_log_likelihood_lookup(
    counts: TermCounts, floor: float = MODEL.floor, model_column: str | None = None
) -> TermLookup:
    """Build a lookup of log-probabilities ``loglik_0``, ``loglik_1``, ..., using ``floor`` for unseen terms.

    If the counts contain several models, ``model_column`` holds each row's model index.
    """
    if model_column:
        per_term, log_probs = log_prob_array_expr(counts), [
            model_log_prob_expr(model_column, c) for c in LABELS
        ]
    else:
        per_term = log_prob_exprs(counts)
        log_probs = list(per_term)
    per_token = {
        f"loglik_{i}": f"coalesce({log_prob}, {math.log(floor)!r}D)"
        for i, log_prob in enumerate(log_probs)
    }
    return TermLookup(counts, per_term, per_token)


def build_probability_lookup(
    counts: TermCounts, floor: float = MODEL.floor
) -> TermLookup:
    """Build a lookup of probabilities ``prob_0``, ``prob_1``, ``prob_2``, using ``floor`` for unseen terms."""
    return TermLookup(
        counts,
        {f"share_{label}": counts.share(label) for label in LABELS},
        {f"prob_{label}": f"coalesce(share_{label}, {floor!r}D)" for label in LABELS},
    )
