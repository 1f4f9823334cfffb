"""Confusion matrices and the metrics derived from them.

Confusion counts are stored in wide format: one row per run and one ``cell_<actual>_<predicted>``
column per matrix cell. A single aggregation computes them, including empty cells. Matrices, metrics
and reports are then derived by reshaping each row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flyleaf.functions.decisions import rounded_ratio
from flyleaf.operators.scaling import build_parameter_grid
from flyleaf.settings import BODY, CLASS_NAMES, LABELS


def cell_name(actual: int, predicted: int) -> str:
    """Return the column name for a confusion matrix cell."""
    return f"cell_{actual}_{predicted}"


CELL_COLUMNS = tuple(
    cell_name(actual, predicted) for actual, predicted in product(LABELS, LABELS)
)


def run_columns(counts_df: DataFrame) -> list[str]:
    """Return the key columns that identify a run in a table of confusion counts."""
    return [name for name in counts_df.columns if name not in CELL_COLUMNS]


def _sum_cells(actual: Sequence[int], predicted: Sequence[int]) -> str:
    return f"({' + '.join(cell_name(a, p) for a, p in product(actual, predicted))})"


_TOTAL_BLOCKS_SQL = _sum_cells(LABELS, LABELS)
_CORRECT_BLOCKS_SQL = f"({' + '.join(cell_name(label, label) for label in LABELS)})"


def confusion_counts(
    predictions: DataFrame,
    run_keys: Sequence[str] = (),
    weight: str = "1",
    labels: Sequence[int] = LABELS,
) -> DataFrame:
    """Count ``(actual, predicted)`` pairs per run. Without ``run_keys``, always returns exactly one row."""
    sum_exprs = [
        f"coalesce(sum(IF(actual = {a} AND predicted = {p}, {weight}, 0)), 0) AS {cell_name(a, p)}"
        for a, p in product(labels, labels)
    ]
    return predictions.groupBy(*run_keys).agg(*map(expr, sum_exprs))


def confusion_counts_grid(
    predictions: DataFrame, labels: Sequence[int] = LABELS, **param_grid: Sequence[int]
) -> DataFrame:
    """Compute confusion counts per parameter combination, with zeros for combinations that have no predictions."""
    grid_df = build_parameter_grid(predictions.sparkSession, **param_grid)
    pairs_df = predictions.select(*param_grid, "actual", "predicted")
    return confusion_counts(
        pairs_df.unionByName(grid_df, allowMissingColumns=True),
        list(param_grid),
        labels=labels,
    )


def matrix_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot confusion counts into three ``(actual, pred_0, pred_1, pred_2)`` rows per run."""
    rows = ", ".join(
        f"{a}, {', '.join(cell_name(a, p) for p in LABELS)}" for a in LABELS
    )
    column_names = ", ".join(f"pred_{label}" for label in LABELS)
    return counts_df.selectExpr(
        *run_columns(counts_df),
        f"stack({len(LABELS)}, {rows}) AS (actual, {column_names})",
    )


def binary_matrix_rows(counts_df: DataFrame) -> DataFrame:
    """Unpivot binary confusion counts into two rows per run, with each class's unrounded recall and precision."""
    labels = (0, 1)
    rows = ", ".join(
        f"{a}, {cell_name(a, 0)}, {cell_name(a, 1)},"
        f" try_divide({cell_name(a, a)}, {_sum_cells([a], labels)}), try_divide({cell_name(a, a)}, {_sum_cells(labels, [a])})"
        for a in labels
    )
    column_names = "actual, pred_0, pred_1, class_recall, class_precision"
    return counts_df.selectExpr(
        *run_columns(counts_df), f"stack(2, {rows}) AS ({column_names})"
    )


def compute_metrics(counts_df: DataFrame) -> DataFrame:
    """Return seven rows per run: overall accuracy, plus recall and precision for each class.

    ``value`` is ``n_correct / n_blocks`` rounded to three decimals, or null if there are no blocks.
    """
    rows = [f"'accuracy', 'all', {_CORRECT_BLOCKS_SQL}, {_TOTAL_BLOCKS_SQL}"]
    for label, name in zip(LABELS, CLASS_NAMES):
        rows.append(
            f"'recall', '{name}', {cell_name(label, label)}, {_sum_cells([label], LABELS)}"
        )
        rows.append(
            f"'precision', '{name}', {cell_name(label, label)}, {_sum_cells(LABELS, [label])}"
        )
    stack_expr = f"stack({len(rows)}, {', '.join(rows)}) AS (metric, class_name, n_correct, n_blocks)"
    metrics_df = counts_df.selectExpr(*run_columns(counts_df), stack_expr)
    return metrics_df.withColumn("value", rounded_ratio("n_correct", "n_blocks"))


def balanced_accuracy(cells: Mapping[str, int]) -> Fraction | None:
    """Return one run's exact mean recall over classes with non-zero support, or None if there are none."""
    supports = {
        actual: sum(cells[cell_name(actual, predicted)] for predicted in LABELS)
        for actual in LABELS
    }
    recalls = [
        Fraction(cells[cell_name(label, label)], support)
        for label, support in supports.items()
        if support
    ]
    return sum(recalls) / len(recalls) if recalls else None


def _mean_ignoring_nulls(ratios: Sequence[str]) -> str:
    total = " + ".join(f"zeroifnull({ratio})" for ratio in ratios)
    non_null_count = " + ".join(f"int({ratio} IS NOT NULL)" for ratio in ratios)
    return f"try_divide({total}, {non_null_count})"


def compare_to_baseline(counts_df: DataFrame) -> DataFrame:
    """Report each run's accuracy alongside metrics that account for class imbalance.

    ``baseline`` is the accuracy of always predicting the majority class. ``balanced_accuracy`` and
    ``macro_f1`` give equal weight to each class present. ``boilerplate_accuracy`` treats header and
    footer as a single class.
    """
    supports = [_sum_cells([label], LABELS) for label in LABELS]
    recalls = [f"try_divide({cell_name(c, c)}, {supports[c]})" for c in LABELS]
    f1_scores = [
        f"try_divide(2 * {cell_name(c, c)}, {supports[c]} + {_sum_cells(LABELS, [c])})"
        for c in LABELS
    ]
    boilerplate_labels = [label for label in LABELS if label != BODY]
    n_binary_correct = f"{_sum_cells(boilerplate_labels, boilerplate_labels)} + {cell_name(BODY, BODY)}"
    return counts_df.selectExpr(
        *run_columns(counts_df),
        f"{_TOTAL_BLOCKS_SQL} AS n_blocks",
        f"try_divide({_CORRECT_BLOCKS_SQL}, {_TOTAL_BLOCKS_SQL}) AS accuracy",
        f"try_divide(greatest({', '.join(supports)}), {_TOTAL_BLOCKS_SQL}) AS baseline",
        f"{_mean_ignoring_nulls(recalls)} AS balanced_accuracy",
        f"{_mean_ignoring_nulls(f1_scores)} AS macro_f1",
        f"try_divide({n_binary_correct}, {_TOTAL_BLOCKS_SQL}) AS boilerplate_accuracy",
    )
