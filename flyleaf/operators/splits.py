"""Document keys and train/test splits."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flyleaf.functions.keys import doc_key, is_held_out
from flyleaf.functions.text import lower_case
from flyleaf.operators.scaling import repartition_for_compute, lookup_join, salt
from flyleaf.settings import DEFAULT_ARCHIVE, LABELS, MODEL, Archive, Holdout

_MAX_COPIES_PER_ROW = 100_000


class TrainTestSplit(NamedTuple):
    """The training and test sets of a dataset."""

    train: DataFrame
    test: DataFrame


def with_doc_key(books: DataFrame, archive: Archive = DEFAULT_ARCHIVE) -> DataFrame:
    """Add each book's ``doc_key``."""
    return books.withColumn("doc_key", doc_key(col("path"), archive.path_prefix))


def book_is_held_out(
    archive: Archive = DEFAULT_ARCHIVE, holdout: Holdout = MODEL.holdout
) -> Column:
    """Return whether the book at ``path`` is in the test set. Books with the same key are in the same split."""
    return is_held_out(doc_key(col("path"), archive.path_prefix), holdout)


def split_books(
    books: DataFrame,
    archive: Archive = DEFAULT_ARCHIVE,
    holdout: Holdout = MODEL.holdout,
) -> TrainTestSplit:
    """Split books by sampling on their keys. Each split is a filter, so no text is joined or shuffled."""
    held_out = book_is_held_out(archive, holdout)
    return TrainTestSplit(books.filter(~held_out), books.filter(held_out))


def get_labelled_passages(passages: DataFrame) -> DataFrame:
    """Return the passages that have one of the three labels, with lowercased text."""
    return passages.filter(col("label").isin(*LABELS)).withColumn(
        "text", lower_case("text")
    )


def get_unlabelled_passages(passages: DataFrame) -> DataFrame:
    """Return ``(passage_id, text)`` for the passages with a null label, with lowercased text."""
    return passages.filter(col("label").isNull()).select(
        "passage_id", lower_case("text").alias("text")
    )


def split_passages(
    passages: DataFrame, holdout: Holdout = MODEL.holdout
) -> TrainTestSplit:
    """Split labelled passages by book. The test set has the columns ``(passage_id, actual, text)``."""
    examples = get_labelled_passages(passages)
    held_out = is_held_out(col("book_id"), holdout)
    test = examples.filter(held_out).selectExpr("passage_id", "label AS actual", "text")
    return TrainTestSplit(examples.filter(~held_out), test)


def with_paths_per_key(keyed_books: DataFrame) -> DataFrame:
    """Add ``n_paths``, the number of rows with the same ``doc_key``.

    The aggregation and join are salted, so a skewed key is spread across many tasks.
    """
    salted = keyed_books.withColumn("salt", salt("path"))
    partial_counts = salted.groupBy("doc_key", "salt").count()
    totals = partial_counts.selectExpr(
        "doc_key", "salt", "sum(count) OVER (PARTITION BY doc_key) AS n_paths"
    )
    joined = salted.join(totals.filter("n_paths > 1"), ["doc_key", "salt"], "left")
    return joined.drop("salt").fillna({"n_paths": 1})


def subtract_keys(keys: DataFrame, keys_to_remove: DataFrame) -> DataFrame:
    """Return the multiset difference of the ``doc_key`` values in ``keys`` and ``keys_to_remove``.

    Unlike ``exceptAll``, which emits all copies of a key in one task, this distributes the copies
    of a skewed key across tasks in bounded chunks.
    """
    signed_counts = keys.selectExpr("doc_key", "1 AS copies").union(
        keys_to_remove.selectExpr("doc_key", "-1")
    )
    chunks = (
        signed_counts.groupBy("doc_key")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
        .selectExpr(
            "doc_key",
            f"explode(sequence(copies, 1, -{_MAX_COPIES_PER_ROW})) AS remaining",
        )
    )
    repeat_expr = f"array_repeat(doc_key, int(least(remaining, {_MAX_COPIES_PER_ROW})))"
    return repartition_for_compute(chunks, "doc_key", "remaining").selectExpr(
        f"explode({repeat_expr}) AS doc_key"
    )


def split_by_list(keyed_books: DataFrame, holdout_keys: DataFrame) -> DataFrame:
    """Add ``split``: ``test`` if the row's ``doc_key`` is in ``holdout_keys``, otherwise ``train``."""
    test_keys = (
        holdout_keys.select("doc_key").distinct().withColumn("split", lit("test"))
    )
    return lookup_join(keyed_books, test_keys, ["doc_key"], salt_by="path").fillna(
        {"split": "train"}
    )
