"""Tests for the bitmap-based run comparison against a block-by-block reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from flyleaf.operators import prediction_log
from flyleaf.operators.sequences import neighbours
from flyleaf.settings import LABELS
from flyleaf.sources.tables import BLOCK_PREDICTIONS
from tests.comparing import assert_rows_equal
from tests.made_up import make_df


def reference_run_comparison(log_rows):
    predictions_by_block = defaultdict(dict)
    flags_by_run_pair = defaultdict(list)
    for run_id, block_size, book_id, actual, block_index, predicted, _ in log_rows:
        if actual in LABELS and predicted in LABELS and block_index is not None:
            run_predictions = predictions_by_block[
                block_size, book_id, actual, block_index
            ]
            run_predictions[run_id] = min(
                predicted, run_predictions.get(run_id, predicted)
            )
    for (block_size, _, actual, _), run_predictions in predictions_by_block.items():
        for run_a, run_b in pairwise(
            sorted(run_predictions, key=lambda run_id: (run_id is not None, run_id))
        ):
            predicted_a, predicted_b = run_predictions[run_a], run_predictions[run_b]
            cells = [
                (predicted_a == actual, predicted_b == actual) == cell
                for cell in product((True, False), repeat=2)
            ]
            flags_by_run_pair[run_a, run_b, block_size].append(
                [*cells, predicted_a != predicted_b]
            )
    return [(*key, *map(sum, zip(*flags))) for key, flags in flags_by_run_pair.items()]


def test_only_gap_boundaries_are_sorted_at_block_level(spark, monkeypatch):
    sorted_row_counts = []

    def neighbours_spy(df, *args):
        sorted_row_counts.append(df.count())
        return neighbours(df, *args)

    blocks = product(range(4), range(640))
    log_rows = [
        (run_id, 3, 7, 1, index, (run_id + index) % 3, None)
        for run_id, index in blocks
        if index != 63 or run_id in (0, 3)
    ]
    monkeypatch.setattr(prediction_log, "neighbours", neighbours_spy)
    assert_rows_equal(
        prediction_log.compare_runs(make_df(spark, BLOCK_PREDICTIONS, log_rows)),
        reference_run_comparison(log_rows),
    )
    assert sorted_row_counts == [4 * 10, 2]


@pytest.mark.parametrize("step", [1, 30_000, 1 << 31])
def test_handles_gaps_nulls_and_conflicting_duplicates(spark, step):
    rng = random.Random(step)
    run_ids = [None, *range(-3 * step, 9 * step, step)]
    column_values = (
        run_ids,
        [3, None],
        [7, None],
        [0, 1, 2, 5, None],
        [None, -1, 0, 1, 62, 63, 64, 900],
        [0, 1, 2, -1, None],
    )
    log_rows = [(*map(rng.choice, column_values), None) for _ in range(2500)]
    assert_rows_equal(
        prediction_log.compare_runs(make_df(spark, BLOCK_PREDICTIONS, log_rows)),
        reference_run_comparison(log_rows),
    )


def test_runs_with_disjoint_blocks_in_same_bitmap_word_return_no_rows(spark):
    log_rows = [(1, 3, 7, 1, 0, 1, None), (2, 3, 7, 1, 1, 1, None)]
    assert_rows_equal(
        prediction_log.compare_runs(make_df(spark, BLOCK_PREDICTIONS, log_rows)), []
    )
