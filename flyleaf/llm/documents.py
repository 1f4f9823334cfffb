"""Shared conventions and helpers for corpus operators.

A corpus is a DataFrame with an integer ``doc_id``, a string ``text`` and any other columns.

* A null text is treated as empty.
* Words are separated by ASCII whitespace: the space and the characters 0x09 to 0x0D.
* When an operator keeps the *first* document, it keeps the one with the smallest ``doc_id``. Null ids sort
  last, and ties between different texts with the same id are broken by a hash of the text.
* An operator that adds columns overwrites input columns of the same name and preserves all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

from flyleaf.operators.scaling import broadcast_if_small, filter_without_pushdown

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return the key that identifies and orders documents. Rows share a key only if both id and text are equal."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_name = unique_column_name(df)
    with_struct = df.withColumn(temp_name, struct_col)
    columns = {
        field: col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_name)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns that ``build_fields`` derives from each result row.

    ``results`` must be materialized, with at most one row per document key in its ``doc`` column.
    ``build_fields`` receives the matching row as a struct, or null if there is none. The texts are
    shuffled only if ``results`` is too large to broadcast.
    """
    temp_name = unique_column_name(docs)
    result_structs = broadcast_if_small(results).select(struct("*").alias(temp_name))
    joined = docs.join(result_structs, document_key() == col(temp_name)["doc"], "left")
    return with_struct_fields(joined, build_fields(col(temp_name))).drop(temp_name)


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to update only ``text``, recompute ``n_chars`` if present, and drop blank documents."""
    passthrough = struct("*").withField("text", lit(""))
    rewritten = operator(docs.select(passthrough.alias("row"), "doc_id", "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        filter_without_pushdown(rewritten, col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
