"""Fit word distributions in a single pass with one pre-aggregated shuffle, producing one row per term."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from flyleaf.functions.text import terms
from flyleaf.operators import token_scan
from flyleaf.operators.scaling import (
    materialize,
    salt,
    small_arrow_batches,
    top_n_per_group,
)
from flyleaf.operators.sections import label_sections
from flyleaf.operators.splits import split_books
from flyleaf.operators.tokens import key_columns
from flyleaf.settings import DEFAULT_ARCHIVE, LABELS, MODEL, Archive, ModelSettings

LABEL_CONDITIONS = tuple(f"label = {label}" for label in LABELS)

_COUNTERS_PER_FREQUENT_TERM = 20


def get_count_columns(table: DataFrame) -> list[str]:
    """Return the ``cnt_0``, ``cnt_1``, ... column names of a term count table."""
    return [name for name in table.columns if name.startswith("cnt_")]


@dataclass(frozen=True)
class TermCounts:
    """A materialized table ``(term, cnt_0, cnt_1, ...)`` with its column totals and size statistics.

    Each count column is one word distribution. Usually there is one per class; an experiment that
    compares several models has a column for every class of every model and counts them in a single pass.
    """

    table: DataFrame
    totals: tuple[float, ...]
    n_terms: int
    term_bytes: int

    @classmethod
    def measure(
        cls, table: DataFrame, write: Callable[[DataFrame], DataFrame] | None = None
    ) -> TermCounts:
        """Compute the column totals and size statistics of a term count table.

        Without ``write``, the table should already be materialized. Otherwise the statistics are
        observed in the same pass as ``write``, which must store the table and return the stored copy.
        """
        sum_exprs = [
            f"coalesce(sum({name}), 0)"
            for name in ["octet_length(term)", *get_count_columns(table)]
        ]
        if write:
            observation = Observation()
            metrics = ["count(*)", *sum_exprs]
            table = write(
                table.observe(
                    observation, *(expr(metric).alias(metric) for metric in metrics)
                )
            )
            n_terms, term_bytes, *totals = (
                observation.get[metric] for metric in metrics
            )
        else:
            n_terms, term_bytes, *totals = table.selectExpr(
                "count(*)", *sum_exprs
            ).collect()[0]
        return cls(table, tuple(totals), n_terms, term_bytes)

    @classmethod
    def store(cls, table: DataFrame) -> TermCounts:
        """Materialize a term count table and compute its statistics."""
        return cls.measure(materialize(table))

    def share(self, column_index: int) -> str:
        """Return a SQL expression for a term's relative frequency in one distribution, null for unseen terms."""
        return f"nullif(cnt_{column_index}, 0) / {self.totals[column_index] or 1}D"

    def distributions(self) -> DataFrame:
        """Return ``(label, term, cnt, prob)`` for every term that occurs in a class."""
        stack_args = ", ".join(
            f"{label}, cnt_{label}, {self.share(label)}" for label in LABELS
        )
        unpivoted = self.table.selectExpr(
            "term", f"stack({len(LABELS)}, {stack_args}) AS (label, cnt, prob)"
        )
        return unpivoted.filter("cnt > 0").select("label", "term", "cnt", "prob")


def count_terms(
    examples: DataFrame,
    tokens: Column,
    conditions: Sequence[str] = LABEL_CONDITIONS,
    weight: str = "1",
) -> DataFrame:
    """Count each term in the examples that match each SQL condition, producing ``cnt_0``, ``cnt_1``, ...

    Counts are partially aggregated before the shuffle, so even a very common term shuffles one row per task.
    """
    exploded = examples.select(*key_columns(examples), explode(tokens).alias("term"))
    sum_exprs = [
        f"sum(IF({condition}, {weight}, 0)) AS cnt_{i}"
        for i, condition in enumerate(conditions)
    ]
    return exploded.groupBy("term").agg(*map(expr, sum_exprs))


def merge_term_counts(*tables: DataFrame) -> DataFrame:
    """Union count tables that share a schema and sum their counts by term."""
    combined = reduce(DataFrame.unionByName, tables)
    return combined.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in combined.columns if name != "term")
    )


def fit(
    examples: DataFrame,
    settings: ModelSettings = MODEL,
    conditions: Sequence[str] = LABEL_CONDITIONS,
) -> TermCounts:
    """Fit word distributions to lowercase examples ``(label, text)``.

    The counts match those of ``count_terms``, but are computed per shard to avoid creating a row per token.
    """
    flags = {f"cnt_{i}": expr(condition) for i, condition in enumerate(conditions)}
    min_length = settings.min_length
    flagged = examples.select(
        col("text").cast("binary"), *(flag.alias(name) for name, flag in flags.items())
    )
    schema = ", ".join(["term string", *(f"{name} long" for name in flags)])
    shard_counts = flagged.mapInArrow(
        lambda batches: token_scan.count_shard_terms(batches, min_length), schema
    )
    with small_arrow_batches(examples.sparkSession):
        return TermCounts.store(merge_term_counts(shard_counts))


def count_book_terms(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    settings: ModelSettings = MODEL,
    conditions: Sequence[str] = LABEL_CONDITIONS,
    weight: str = "1",
) -> DataFrame:
    """Count terms per section over the usable raw books in the training split."""
    sections = label_sections(
        split_books(books, archive, settings.holdout).train, archive
    )
    return count_terms(
        sections, terms(col("text"), settings.min_length), conditions, weight
    )


def compute_class_totals(
    examples: DataFrame, settings: ModelSettings = MODEL
) -> DataFrame:
    """Count the texts, tokens, distinct terms and singletons (terms that occur exactly once) per class."""
    # Append a null sentinel token to each text so that the same pass also counts the texts.
    tokens = array_append(
        terms(coalesce("text", lit("")), settings.min_length), lit(None)
    )
    class_structs = ", ".join(
        f"""struct({label} AS label,
            coalesce(sum(cnt_{label}) FILTER (WHERE term IS NULL), 0) AS n_passages,
            coalesce(sum(cnt_{label}) FILTER (WHERE term IS NOT NULL), 0) AS n_tokens,
            count(term) FILTER (WHERE cnt_{label} > 0) AS n_terms,
            count(term) FILTER (WHERE cnt_{label} = 1) AS n_singletons)"""
        for label in LABELS
    )
    totals = count_terms(examples, tokens).selectExpr(
        f"array({class_structs}) AS classes"
    )
    return totals.selectExpr("inline_outer(classes)")


def find_distinctive_terms(
    model: TermCounts, floor: float = MODEL.floor, limit: int = 50
) -> DataFrame:
    """Return each class's top terms by likelihood ratio against the other class where the term is most likely.

    Ratios are rounded to six significant digits for ranking, so ties are broken by term rather
    than by floating-point error.
    """
    stack_args = []
    for label in LABELS:
        other_probs = ", ".join(
            f"coalesce({model.share(c)}, {floor!r}D)" for c in LABELS if c != label
        )
        stack_args.append(
            f"{label}, cnt_{label}, {model.share(label)} / greatest({other_probs})"
        )
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (label, cnt, ratio)"
    )
    ratios = (
        model.table.selectExpr("term", stack_expr)
        .filter("cnt > 0")
        .withColumn("rounded", format_string("%.5e", "ratio").cast("double"))
    )
    top_terms = top_n_per_group(ratios, ["label"], [desc("rounded")], "term", limit)
    return top_terms.select("label", "place", "term", "cnt", "ratio")


def find_frequent_terms(
    examples: DataFrame, settings: ModelSettings = MODEL, one_in: int = 1000
) -> DataFrame:
    """Find the terms that make up at least ``1 / one_in`` of their class's tokens, using fixed-size sketches.

    There are no false negatives. ``est_cnt`` never underestimates, and overestimates by less than a fifth of
    the threshold, so terms just below it may be included. The vocabulary is neither shuffled nor stored:
    each task emits one sketch per class, and the sketches are merged in two stages.
    """
    n_counters = _COUNTERS_PER_FREQUENT_TERM * one_in
    tokens = examples.withColumn("task", spark_partition_id()).select(
        "label",
        salt("task").alias("shard"),
        explode(terms(col("text"), settings.min_length)).alias("term"),
    )
    shard_sketches = tokens.groupBy("label", "shard").agg(
        expr(f"approx_top_k_accumulate(term, {n_counters}) AS sketch"),
        count("*").alias("n_tokens"),
    )
    class_sketches = shard_sketches.groupBy("label").agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_tokens").alias("class_tokens"),
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (term, est_cnt)"
    )
    return class_sketches.selectExpr("label", top_k_expr, "class_tokens").filter(
        f"est_cnt * {one_in} >= class_tokens"
    )
