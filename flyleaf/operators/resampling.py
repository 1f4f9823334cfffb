"""Executor-side bootstrap resampling, applied to one page of a run's books at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BOOKS_PER_PAGE = 512

RESAMPLE_SUMS_SCHEMA = (
    "run_id bigint, block_size int, resample bigint, n_blocks bigint, n_wrong bigint"
)


def sample_page_draw_counts(
    seed: int, n_books: int, page: int, n_resamples: int
) -> np.ndarray:
    """Sample how many of each resample's ``n_books`` draws come from the given page.

    The page range is repeatedly bisected, and a binomial draw splits the count between the halves.
    Each split is seeded by its range, so all pages share one multinomial sample without coordination.
    """
    counts = np.full(n_resamples, n_books)
    low, high = 0, -(-n_books // BOOKS_PER_PAGE)
    while high - low > 1:
        middle = (low + high) // 2
        left_prob = (
            (middle - low)
            * BOOKS_PER_PAGE
            / (min(high * BOOKS_PER_PAGE, n_books) - low * BOOKS_PER_PAGE)
        )
        left_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, left_prob
        )
        low, high, counts = (
            (low, middle, left_counts)
            if page < middle
            else (middle, high, counts - left_counts)
        )
    return counts


def resample_pages(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each page and resample, sum ``n_blocks`` and ``n_wrong`` over the books sampled from that page."""
    for batch in batches:
        for row in range(batch.num_rows):
            seed, n_books, page = (
                batch[name][row].as_py() for name in ("stream", "n_books", "page")
            )
            counts = sample_page_draw_counts(seed, n_books, page, n_resamples)
            books = batch["books"][row].values
            sample_indices = np.random.default_rng([seed, page, page + 1]).integers(
                len(books), size=counts.sum()
            )
            offsets = np.append(0, counts.cumsum())

            columns = {
                name: pa.repeat(batch[name][row], n_resamples)
                for name in ("run_id", "block_size")
            }
            columns["resample"] = np.arange(n_resamples)
            for name in ("n_blocks", "n_wrong"):
                columns[name] = np.diff(
                    np.append(0, books.field(name).to_numpy()[sample_indices].cumsum())[
                        offsets
                    ]
                )
            yield pa.record_batch(columns)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
