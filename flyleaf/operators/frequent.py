"""Candidate generation, the first pass of exact frequent-item counting, without shuffling rare items."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyleaf.operators.scaling import materialize

ExpandFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_frequent_candidates(
    occurrences: DataFrame, n_books: int, min_count: int, expand: ExpandFn | None = None
) -> DataFrame:
    """Materialize every ``item`` that occurs at least ``min_count`` times, plus a few false positives.

    ``occurrences`` has integer columns ``book`` and ``item``, and each book's rows must be contiguous. Tasks
    count items one batch of books at a time and emit only the repeats (all occurrences but the first). An
    item is therefore undercounted by at most one per batch, and there are fewer batches than ``min_count``.
    If ``min_count`` is a fixed fraction of the books, neither the batch size nor the number of candidates
    grows with the corpus.

    With ``expand``, tasks derive those two columns from rows of any schema, so they never pass through the JVM.
    """
    if min_count < 2:
        raise ValueError("min_count must be at least 2")
    books_per_batch = math.ceil(n_books / max(min_count // 4, 1))
    repeats = count_batch_repeats(
        occurrences.coalesce(min_count // 2), books_per_batch, expand
    )
    totals = materialize(
        repeats.groupBy("item").agg(F.sum("n_repeats").alias("n_repeats"))
    )
    n_batches = totals.filter("item IS NULL").agg(F.sum("n_repeats")).first()[0] or 0
    return materialize(
        totals.filter(
            f"item IS NOT NULL AND n_repeats >= {min_count - n_batches}"
        ).select("item")
    )


def count_batch_repeats(
    occurrences: DataFrame, books_per_batch: int, expand: ExpandFn | None = None
) -> DataFrame:
    """Return each batch's repeated items with their ``n_repeats``, plus a null-item sentinel row to count the batch."""

    def count_repeats(item_arrays: list[np.ndarray]) -> pa.RecordBatch:
        items, counts = np.unique(np.concatenate(item_arrays), return_counts=True)
        items_with_sentinel = pa.concat_arrays(
            [pa.array(items[counts > 1]), pa.nulls(1, pa.int64())]
        )
        return pa.record_batch(
            {
                "item": items_with_sentinel,
                "n_repeats": np.append(counts[counts > 1] - 1, 1),
            }
        )

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, book_ids = [], set()
        for chunk in expand(chunks) if expand else chunks:
            buffer.append(chunk["item"].to_numpy().copy())
            book_ids.update(chunk["book"].unique().to_pylist())
            # The last book may continue in the next chunk, so it counts toward the next batch.
            if len(book_ids) > books_per_batch:
                yield count_repeats(buffer)
                buffer, book_ids = [], set()
        if buffer:
            yield count_repeats(buffer)

    input_df = occurrences if expand else occurrences.select("book", "item")
    return input_df.mapInArrow(process_partition, "item long, n_repeats long")
