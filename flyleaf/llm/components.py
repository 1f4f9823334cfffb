"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020). Built-in functions only."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from flyleaf.operators.scaling import (
    broadcast_bytes,
    lookup_join,
    materialize,
    temporary_table,
)

_BYTES_PER_TASK = 32 << 20

# A star graph contracts in two iterations under a fixed ordering; reseeding periodically shortens long paths.
_STEPS_PER_ORDERING = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``group``, a representative node of its component.

    Self-loops are ignored. Each iteration relabels every node with its minimum neighbour in hash order,
    itself included, and drops edges whose endpoints share a label. The graph shrinks by a constant factor
    on average, regardless of its shape. Each iteration is written to the shared directory, and lookup
    joins are salted unless they are broadcast.
    """
    mappings = []
    # Checkpoints propagate size estimates, whose digit count triples per iteration. Tables report their actual size.
    with ExitStack() as stack:
        edges = stack.enter_context(
            temporary_table(edges.filter("a != b").select("a", "b"))
        )
        while edge_bytes := broadcast_bytes(edges):
            # There are at most two nodes per edge, and a mapping row is as wide as an edge row.
            n_tasks, mapping_bytes = (
                math.ceil(edge_bytes / _BYTES_PER_TASK),
                2 * edge_bytes,
            )
            mapping = materialize(
                _find_min_neighbours(
                    edges, len(mappings) // _STEPS_PER_ORDERING
                ).coalesce(n_tasks)
            )
            mappings.append((mapping, mapping_bytes))
            edges = stack.enter_context(
                temporary_table(
                    contract_edges(edges, mapping, mapping_bytes).coalesce(n_tasks)
                )
            )

    groups, group_bytes = (
        mappings.pop() if mappings else (edges.toDF("node", "group").limit(0), 0)
    )
    for mapping, mapping_bytes in reversed(mappings):
        groups = materialize(rename(mapping, "group", groups, "node", group_bytes))
        group_bytes = mapping_bytes
    return groups


def with_group_min(members: DataFrame, column: str) -> DataFrame:
    """Add ``least``, the per-group minimum of ``column``, to a materialized DataFrame with ``node`` and ``group``."""
    group_mins = materialize(members.groupBy("group").agg(F.min(column).alias("least")))
    return lookup_join(members, group_mins, ["group"], "node")


def rename(
    df: DataFrame,
    column: str,
    groups: DataFrame,
    salt_by: str,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Replace the node ids in ``column`` with their group ids. Nodes without a group are left unchanged."""
    joined = lookup_join(
        df, groups.toDF(column, "_group"), [column], salt_by, measured_bytes
    )
    return joined.withColumn(column, coalesce("_group", column)).select(*df.columns)


def contract_edges(
    edges: DataFrame, groups: DataFrame, measured_bytes: int | None = None
) -> DataFrame:
    """Map edge endpoints to their groups, then drop self-loops and duplicate edges."""
    # Compute the salt first, because relabelling one endpoint can make all edges of a high-degree node identical.
    edges = edges.withColumn("link", xxhash64("a", "b"))
    for endpoint in "ab":
        edges = rename(edges, endpoint, groups, "link", measured_bytes)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("place"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(*map(sort_key, "ab")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("group"))
