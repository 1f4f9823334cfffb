"""Global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from flyleaf.llm.documents import unique_column_name
from flyleaf.operators.scaling import materialize

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_INDEX_BITS = 33


def with_rank(df: DataFrame, *order_by: str) -> DataFrame:
    """Materialise ``df`` and add a zero-based ``rank``, ascending by ``order_by`` with nulls first.

    Ties are broken by input position. Rows are range-partitioned and sorted within partitions, and
    only the partition sizes are collected to the driver. Equal keys can span several partitions, so
    hot keys do not cause skew.
    """
    tiebreaker = unique_column_name(df)
    input_df = materialize(df.withColumn(tiebreaker, monotonically_increasing_id()))
    sorted_df = (
        input_df.repartitionByRange(*order_by, tiebreaker)
        .sortWithinPartitions(*order_by, tiebreaker)
        .drop(tiebreaker)
    )
    indexed_df = materialize(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    )

    partition_id = shiftright("rank", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = split(lit(",".join(map(str, offsets))), ",").cast("array<long>")[
        partition_id
    ]
    return indexed_df.withColumn(
        "rank", partition_offset + col("rank").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    )
