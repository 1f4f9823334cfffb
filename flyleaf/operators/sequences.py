"""Compute running totals and adjacent row pairs over arbitrarily large groups.

A plain window sorts each group in a single task. Here, a group ordered by distinct integers is
range-partitioned into pages, which are recursively grouped into higher-level pages, so no window partition
holds more than one page. The number of levels depends on the range of the values, and is usually one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, shiftright, struct

_PAGE_BITS = 16


def count_paging_levels(df: DataFrame, position_col: str) -> int:
    """Return how many times positions must be bucketed into pages before each group fits in a single page."""
    ((min_position, max_position),) = df.select(
        F.min(position_col), F.max(position_col)
    ).collect()
    span = 0 if min_position is None else max_position - min_position
    return max(span.bit_length() - 1, 0) // _PAGE_BITS


def page_partition_keys(position_col: str, n_levels: int) -> list[Column]:
    """Return the extra keys a shuffle before ``neighbours`` needs to avoid putting a whole group in one partition."""
    return [shiftright(position_col, _PAGE_BITS)] if n_levels else []


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the group's preceding rows, and ``total``, the group's sum."""

    def add_totals(level_df: DataFrame, order_col: str, n_levels: int) -> DataFrame:
        page_col = f"_page_{n_levels}"
        paged = level_df.withColumn(page_col, shiftright(order_col, _PAGE_BITS))
        window = Window.partitionBy(*group_cols, *([page_col] if n_levels else []))
        preceding_sum = F.sum(value_col).over(window.orderBy(order_col)) - col(
            value_col
        )
        if not n_levels:
            return level_df.withColumns(
                {"before": preceding_sum, "total": F.sum(value_col).over(window)}
            )
        page_totals = add_totals(
            paged.groupBy(*group_cols, page_col).agg(F.sum(value_col).alias(value_col)),
            page_col,
            n_levels - 1,
        )
        joined = paged.join(page_totals.drop(value_col), [*group_cols, page_col])
        return joined.withColumn("before", col("before") + preceding_sum).drop(page_col)

    return add_totals(df, position_col, count_paging_levels(df, position_col))


def neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    n_levels: int | None = None,
) -> DataFrame:
    """Return one row per pair of consecutive rows in a group, as the structs ``earlier`` and ``later``.

    ``n_levels`` can be precomputed from any cheaper table with the same ``position_col`` values.
    """
    n_levels = count_paging_levels(df, position_col) if n_levels is None else n_levels
    row_struct = struct(position_col, value_col)
    level_df = df.select(
        *group_cols,
        col(position_col).alias("place"),
        row_struct.alias("first"),
        row_struct.alias("last"),
    )
    pair_dfs = []
    for remaining_levels in range(n_levels, -1, -1):
        page_keys = page_partition_keys("place", remaining_levels)
        earlier = lag("last").over(
            Window.partitionBy(*group_cols, *page_keys).orderBy("place")
        )
        pair_dfs.append(
            level_df.select(
                *group_cols, earlier.alias("earlier"), col("first").alias("later")
            )
        )
        if remaining_levels:
            grouped_by_page = level_df.groupBy(*group_cols, page_keys[0].alias("place"))
            level_df = grouped_by_page.agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
    return reduce(DataFrame.unionByName, pair_dfs).filter("earlier IS NOT NULL")
