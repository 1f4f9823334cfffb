"""Analyses of the block-level prediction log.

The log is large and contains duplicate rows. Every analysis first packs it into bitmasks, with one
row per 64-bit word of consecutive blocks in a section. Setting a bit is idempotent, so packing
deduplicates exactly. It also runs map-side, so it shuffles far less data than ``distinct`` would.
Unaggregated rows are never shuffled by run, book or section.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from flyleaf.functions.sql import column_for_label
from flyleaf.operators import confusion
from flyleaf.operators.scaling import (
    repartition_for_compute,
    materialize,
    top_n_per_group,
)
from flyleaf.operators.sequences import (
    count_paging_levels,
    neighbours,
    page_partition_keys,
    with_running_totals,
)
from flyleaf.settings import LABELS

RUN_KEYS = ("run_id", "block_size")
SECTION_KEYS = (*RUN_KEYS, "book_id", "actual")
MASK_COLUMNS = tuple(f"mask_{label}" for label in LABELS)

_WORD_KEYS = ("block_size", "book_id", "actual", "word")
_SCORED_MASK = f"({' | '.join(MASK_COLUMNS)})"
_CORRECT_MASK = column_for_label("actual", "mask")
_EXPLODE_BITS = "explode(sequence(0, 63)) AS bit"


def pack_predictions(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Pack the log into one row per section and 64-block ``word``; ``mask_c`` flags the blocks predicted as ``c``.

    Rows whose actual or predicted class is not a valid label are scoring failures and are dropped.
    """
    mask_exprs = [
        f"bit_or(IF(predicted = {label}, shiftleft(1L, int(block_idx & 63)), 0)) AS {mask}"
        for label, mask in zip(LABELS, MASK_COLUMNS)
    ]
    return (
        log.filter(f"actual IN {LABELS} AND predicted IN {LABELS}")
        .groupBy(*extra_keys, *SECTION_KEYS, expr("shiftright(block_idx, 6) AS word"))
        .agg(*map(expr, mask_exprs))
    )


def unpack_counts(packed: DataFrame) -> DataFrame:
    """Explode each packed row into one row per ``predicted`` class it contains, with its ``n_blocks``."""
    count_exprs = ", ".join(f"bit_count({mask})" for mask in MASK_COLUMNS)
    exploded = packed.selectExpr(
        "*", f"posexplode(array({count_exprs})) AS (predicted, n_blocks)"
    )
    return exploded.filter("n_blocks > 0")


def count_confusion_cells(packed: DataFrame, *group_keys: str) -> DataFrame:
    """Return ``n_blocks`` for each pair of actual and predicted class that occurs in a group."""
    cells = unpack_counts(packed).groupBy(*group_keys, "actual", "predicted")
    return cells.agg(F.sum("n_blocks").alias("n_blocks"))


def count_confusion_by_run(log: DataFrame) -> DataFrame:
    """Return the confusion matrix counts per run and block size."""
    return confusion.confusion_counts(
        unpack_counts(pack_predictions(log)), RUN_KEYS, weight="n_blocks"
    )


def count_errors_by_book(log: DataFrame) -> DataFrame:
    """Return ``n_blocks`` and ``n_wrong`` per run, block size and book."""
    return (
        pack_predictions(log)
        .groupBy(*RUN_KEYS, "book_id")
        .agg(
            expr(f"sum(bit_count({_SCORED_MASK})) AS n_blocks"),
            expr(f"sum(bit_count({_SCORED_MASK} & ~{_CORRECT_MASK})) AS n_wrong"),
        )
    )


def rank_books_by_errors(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the books with the most misclassified blocks per run and block size, and their share of all errors."""
    books = count_errors_by_book(log).filter("n_wrong > 0")
    top_books = top_n_per_group(books, RUN_KEYS, [desc("n_wrong")], "book_id", limit)
    totals = books.groupBy(*RUN_KEYS).agg(F.sum("n_wrong").alias("all_wrong"))
    return top_books.join(totals, list(RUN_KEYS)).selectExpr(
        *RUN_KEYS,
        "place",
        "book_id",
        "n_blocks",
        "n_wrong",
        "n_wrong / all_wrong AS error_share",
    )


def compute_error_rate_by_position(log: DataFrame) -> DataFrame:
    """Return the error rate by position decile within a section, per block size and class, across all runs."""
    words = pack_predictions(log).selectExpr(
        *SECTION_KEYS,
        "word",
        f"{_SCORED_MASK} AS scored",
        f"{_CORRECT_MASK} AS correct",
        f"bit_count({_SCORED_MASK}) AS in_word",
    )
    running_totals = with_running_totals(
        materialize(words), SECTION_KEYS, "word", "in_word"
    )
    rank_expr = "before + bit_count(scored & ~shiftleft(-1L, bit))"
    return (
        repartition_for_compute(running_totals, *SECTION_KEYS, "word")
        .selectExpr("*", _EXPLODE_BITS)
        .filter("getbit(scored, bit) = 1")
        .groupBy(
            "block_size", "actual", expr(f"int(10 * ({rank_expr}) div total) AS tenth")
        )
        .agg(
            count("*").alias("n_blocks"),
            expr("count_if(getbit(correct, bit) = 0) AS n_wrong"),
        )
        .withColumn("error_rate", expr("n_wrong / n_blocks"))
    )


def compare_runs(log: DataFrame) -> DataFrame:
    """Pair each run with the next run that scored the same block, and count the outcomes per pair.

    Runs are compared one 64-block word at a time. A block is exploded into its own row only when
    exactly one of two consecutive runs scored it.
    """
    n_levels = count_paging_levels(log, "run_id")
    run_pairs = _pair_consecutive_runs(pack_predictions(log), n_levels)
    pair_counts = _count_overlapping_pairs(run_pairs).unionByName(
        _count_pairs_across_gaps(run_pairs, n_levels)
    )
    outcomes = {
        "both_right": "a = actual AND b = actual",
        "only_a_right": "a = actual AND b != actual",
        "only_b_right": "a != actual AND b = actual",
        "both_wrong": "a != actual AND b != actual",
        "n_changed": "a != b",
    }
    sum_exprs = [
        expr(f"sum(IF({condition}, n_blocks, 0)) AS {name}")
        for name, condition in outcomes.items()
    ]
    return pair_counts.groupBy("run_a", "run_b", "block_size").agg(*sum_exprs)


def _pair_consecutive_runs(packed: DataFrame, n_levels: int) -> DataFrame:
    """Pair the consecutive runs of each word: ``run_a`` with masks ``a_0``, ... and ``run_b`` with ``b_0``, ..."""
    # If duplicate rows have conflicting predictions, keep the lowest class label.
    masks = expr(
        "struct(mask_0, mask_1 & ~mask_0 AS mask_1, mask_2 & ~(mask_0 | mask_1) AS mask_2)"
    )
    words = repartition_for_compute(
        packed, *_WORD_KEYS, *page_partition_keys("run_id", n_levels)
    ).withColumn("masks", masks)
    return neighbours(words, _WORD_KEYS, "run_id", "masks", n_levels).selectExpr(
        *_WORD_KEYS,
        "earlier.run_id AS run_a",
        "later.run_id AS run_b",
        *(f"earlier.masks.mask_{c} AS a_{c}" for c in LABELS),
        *(f"later.masks.mask_{c} AS b_{c}" for c in LABELS),
    )


def _count_overlapping_pairs(run_pairs: DataFrame) -> DataFrame:
    """Count the blocks in each word that one run predicted as ``a`` and the next run as ``b``."""
    cells = [f"{a}, {b}, bit_count(a_{a} & b_{b})" for a, b in product(LABELS, LABELS)]
    stack_expr = f"stack({len(cells)}, {', '.join(cells)}) AS (a, b, n_blocks)"
    return run_pairs.selectExpr(
        "run_a", "run_b", "block_size", "actual", stack_expr
    ).filter("n_blocks > 0")


def _count_pairs_across_gaps(run_pairs: DataFrame, n_levels: int) -> DataFrame:
    """Pair the predictions for each block that the runs of its word between ``run_a`` and ``run_b`` skipped.

    A gap starts where only the earlier of two consecutive runs has the block, and ends where only the
    later one has it. Starts and ends alternate, so each start is paired with the next gap boundary.
    The output columns match ``_count_overlapping_pairs``.
    """
    scored_a, scored_b = (" | ".join(f"{side}_{c}" for c in LABELS) for side in "ab")
    when_clauses = " ".join(
        f"WHEN getbit(a_{c} | b_{c}, bit) = 1 THEN {c}" for c in LABELS
    )
    boundary_expr = f"struct(getbit({scored_a}, bit) = 1 AS starts_gap, run_a, CASE {when_clauses} END AS predicted)"
    gap_boundaries = (
        run_pairs.withColumn("in_one", expr(f"({scored_a}) ^ ({scored_b})"))
        .filter("in_one != 0")
        .selectExpr("*", _EXPLODE_BITS)
        .filter("getbit(in_one, bit) = 1")
        .withColumn("edge", expr(boundary_expr))
    )
    # Repartition so that no task holds both the sorted words and the sorted gap boundaries at once.
    repartitioned = repartition_for_compute(
        gap_boundaries, *_WORD_KEYS, "bit", *page_partition_keys("run_b", n_levels)
    )
    gaps = neighbours(
        repartitioned, [*_WORD_KEYS, "bit"], "run_b", "edge", n_levels
    ).filter("earlier.edge.starts_gap")
    return gaps.selectExpr(
        "earlier.edge.run_a",
        "later.run_b",
        "block_size",
        "actual",
        "earlier.edge.predicted AS a",
        "later.edge.predicted AS b",
        "1 AS n_blocks",
    )
