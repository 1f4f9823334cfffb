"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

A label's vectors do not need to fit in a single task. Spark builds the upper levels of each label's tree by
recursively partitioning its vectors around centres until every cell is small, and traverses those levels with
joins. Each remaining cell pair is sent to a task, which continues the traversal in the cells' local cover trees.
At every level, the covering radii are used to prune distant pairs and accept pairs whose points all match.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flyleaf.llm import batches, cover_tree
from flyleaf.llm.components import connected_components, with_group_min
from flyleaf.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, cosine_to_distance
from flyleaf.operators.scaling import (
    lookup_join,
    materialize,
    materialize_and_clean_shuffles,
    temporary_table,
)

# Centres are chosen from a sample of each cell. They affect only the shape of the tree, not the result.
_SAMPLE_SIZE, _MAX_CENTRES = 256, 64

# Target number of vectors per chunk when assigning a cell's vectors to centres.
_CHUNK_SIZE = 1 << 14

# Centres cannot separate vectors within this radius, so such cells are split round-robin by node id.
_MIN_RADIUS = 1e-4


def find_groups(
    vectors: DataFrame, min_cosine: float = 0.93, cell_size: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``(vec_id, embedding, label)``.

    Two rows match if their labels are equal and their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` is a row's number of matches, ``component_id`` is the smallest id in its
    connected component, and ``kept`` is true for the row with that id. No match is missed.

    A row has no matches if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths never match. Identical vectors always match, as do duplicate rows,
    which get the same result. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns no rows.

    A task compares at most ``cell_size`` by ``cell_size`` vectors. Pruning is effective on clustered vectors.
    If they are spread uniformly over many dimensions, the cost is quadratic in the number of vectors per label.
    """
    if not -1 <= min_cosine <= 1 or cell_size < 2:
        raise ValueError("min_cosine must be from -1 to 1, and cell_size at least 2")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    digest = struct(
        *(xxhash64(lit(seed), "label", vector).alias(f"half_{seed}") for seed in (0, 1))
    )
    keyed = vectors.select(
        "vec_id", "label", vector, when(is_valid, digest).alias("key")
    )

    # Deduplicate identical vectors into one weighted node before any comparison.
    grouped = keyed.filter("key IS NOT NULL").groupBy("key", "label", vector)
    deduplicated = grouped.agg(
        count("*").alias("weight"), F.min("vec_id").alias("vec_id")
    )
    with temporary_table(
        deduplicated.withColumn("node", monotonically_increasing_id())
    ) as nodes:
        points = nodes.select(
            xxhash64("label", F.size(vector)).alias("cell"), "node", "weight", vector
        )
        matches = _find_matches(points, min_cosine, cell_size)
        groups = connected_components(matches.selectExpr("node AS a", "other AS b"))
        counts = (
            matches.groupBy("node")
            .agg((F.sum("n_partners") - 1).alias("n_links"))
            .filter("n_links > 0")
        )
        matched_nodes = counts.join(nodes.select("node", "key", "vec_id"), "node").join(
            groups, "node", "left"
        )
        matched_nodes = materialize(
            matched_nodes.withColumn("group", coalesce("group", "node"))
        )

    results = materialize(
        with_group_min(matched_nodes, "vec_id").select("key", "n_links", "least")
    )
    component_id = coalesce("least", "vec_id")
    return lookup_join(
        keyed.select("vec_id", "key"), results, ["key"], "vec_id"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _find_matches(points: DataFrame, min_cosine: float, cell_size: int) -> DataFrame:
    """Materialize rows with a ``node``, a partial match count ``n_partners`` and an ``other`` node in its component.

    The counts include self-matches. Each iteration descends one level of the tree. A cell that is small
    enough becomes a leaf and is carried forward as its own only child.
    """
    max_distance = float(cosine_to_distance(min_cosine))
    with ExitStack() as stack:

        def to_temp_table(rows: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(rows))

        cells_to_split = to_temp_table(
            points.groupBy("cell").agg(
                count("*").alias("size"), lit(2.0).alias("radius")
            )
        )
        pairs, leaf_cells, levels, accepted = (
            cells_to_split.selectExpr("cell AS a", "cell AS b"),
            [],
            [],
            [],
        )
        while not levels or not cells_to_split.isEmpty():
            points = to_temp_table(
                _assign_to_child_cells(points, cells_to_split, cell_size, max_distance)
            )
            levels.append(points)
            cells = to_temp_table(
                reduce(DataFrame.unionByName, leaf_cells, _compute_cell_stats(points))
            )

            candidates = to_temp_table(
                _expand_child_pairs(pairs, cells).filter(
                    expr("gap - radii") <= max_distance + DISTANCE_TOLERANCE
                )
            )
            is_full_match = expr("gap + radii") < max_distance - DISTANCE_TOLERANCE
            accepted.append(candidates.filter(is_full_match))
            pairs = candidates.filter(~is_full_match).selectExpr(
                "x.cell AS a", "y.cell AS b"
            )

            pending_cells = cells.join(
                pairs.select(explode(array("a", "b")).alias("cell")).distinct(), "cell"
            )
            cells_to_split = materialize(
                pending_cells.filter(col("size") > cell_size).select(
                    "cell", "size", "radius"
                )
            )
            leaf_cells = [
                pending_cells.filter(col("size") <= cell_size).withColumn(
                    "parent", col("cell")
                )
            ]

        members = reduce(DataFrame.union, levels)
        cell_matches = _link_accepted_cells(
            members.select("cell", "node"), reduce(DataFrame.union, accepted)
        )
        leaf_points = _join_cells(
            members, materialize(leaf_cells[0].select("cell", "size"))
        )
        return materialize_and_clean_shuffles(
            cell_matches.union(_link_leaves(leaf_points, pairs, min_cosine))
        )


def _join_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Filter ``points`` to those in ``cells`` and add the columns of their cell."""
    joined = lookup_join(
        points.select("cell", "node", "weight", "embedding"), cells, ["cell"], "node"
    )
    return joined.filter("size IS NOT NULL")


def _assign_to_child_cells(
    points: DataFrame, cells: DataFrame, cell_size: int, max_distance: float
) -> DataFrame:
    """Split ``cells`` and return their points with the new ``cell``, its ``parent`` and the ``distance`` to its centre."""
    sample_hash = xxhash64("node", "cell")
    n_chunks = ceil(col("size") / _CHUNK_SIZE)
    members = _join_cells(points, cells)
    sample = members.filter(pmod(sample_hash, col("size")) < _SAMPLE_SIZE).withColumn(
        "draw", sample_hash
    )
    replicated = sample.withColumn("portion", explode(sequence(lit(0), n_chunks - 1)))
    chunked = members.withColumn("portion", pmod(xxhash64("node"), n_chunks))

    # Re-alias the sample's columns to avoid ambiguous references, since both sides derive from the same DataFrame.
    aliased = replicated.select(*(col(name).alias(name) for name in replicated.columns))
    cogrouped = chunked.groupBy("cell", "portion").cogroup(
        aliased.groupBy("cell", "portion")
    )
    base_ddl = members.select("cell", "node", "weight", "embedding").schema.toDDL()
    schema = f"{base_ddl.replace(' NOT NULL', '')}, pivot long, part long, distance double, centre array<double>"
    assigned = cogrouped.applyInArrow(
        lambda chunk, cell_sample: _assign_to_pivots(
            chunk, cell_sample, cell_size, max_distance
        ),
        schema,
    )
    return assigned.withColumns(
        {"parent": col("cell"), "cell": xxhash64("cell", "pivot", "part")}
    )


def _assign_to_pivots(
    members: pa.Table, sample: pa.Table, cell_size: int, max_distance: float
) -> pa.Table:
    """Choose well-separated centres from ``sample`` and assign each member to the nearest, whose node is its ``pivot``.

    A dense cluster around a centre becomes a separate ``part`` with at most half the radius, so a large group
    of near duplicates can be accepted in bulk. ``centre`` is populated for one member of each child cell.
    """
    if not len(members):
        return pa.table({})
    sample = sample.sort_by("draw")
    size = sample["size"][0].as_py()
    radius = sample["radius"][0].as_py()
    n_children = min(-(-2 * size // cell_size), _MAX_CENTRES) if size > cell_size else 1
    core_radius = max(
        min(max_distance, radius) / 2 - DISTANCE_TOLERANCE, _MIN_RADIUS / 2
    )

    sample_vectors = _unit_vectors(sample)
    is_near = cosine_to_distance(sample_vectors @ sample_vectors.T) <= core_radius
    pivots = []
    for candidate in range(len(sample_vectors)):
        if len(pivots) < n_children and not is_near[candidate, pivots].any():
            pivots.append(candidate)
    is_dense = 2 * (is_near[pivots].sum(axis=1) - 1) * size >= cell_size * len(
        sample_vectors
    )

    cosines = _unit_vectors(members) @ sample_vectors[pivots].T
    nearest = cosines.argmax(axis=1)
    distances = cosine_to_distance(cosines.max(axis=1))
    parts = (is_dense[nearest] & (distances <= core_radius)).astype(
        np.int64
    ) % n_children
    if radius <= _MIN_RADIUS:
        parts = members["node"].to_numpy().argsort().argsort() % n_children

    null_mask = np.ones(len(members), bool)
    null_mask[np.unique(nearest * n_children + parts, return_index=True)[1]] = False
    new_columns = {
        "pivot": sample["node"].to_numpy()[pivots][nearest],
        "part": parts,
        "distance": distances,
        "centre": batches.to_list_array(list(sample_vectors[pivots])).take(
            pa.array(nearest, mask=null_mask)
        ),
    }
    return pa.table(
        {name: members[name] for name in ("cell", "node", "weight", "embedding")}
        | new_columns
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    """Compute each cell's ``centre``, covering ``radius``, ``size`` (points), ``weight`` (rows) and minimum ``node``."""
    return points.groupBy("parent", "cell").agg(
        F.max("centre").alias("centre"),
        F.max("distance").alias("radius"),
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("node").alias("node"),
    )


def _expand_child_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand cell pairs ``(a, b)`` into child pairs ``(x, y)`` with their centre distance ``gap`` and summed ``radii``."""

    def select_children(parent_alias: str, child_alias: str) -> DataFrame:
        return cells.select(
            col("parent").alias(parent_alias), struct("*").alias(child_alias)
        )

    child_pairs = (
        pairs.join(select_children("a", "x"), "a")
        .join(select_children("b", "y"), "b")
        .filter("a != b OR x.cell <= y.cell")
    )
    return child_pairs.selectExpr(
        *(
            f"struct({side}.cell, {side}.node, {side}.weight) AS {side}"
            for side in "xy"
        ),
        "sqrt(aggregate(zip_with(x.centre, y.centre, (p, q) -> p - q), 0D, (sum, d) -> sum + d * d)) AS gap",
        "x.radius + y.radius AS radii",
    )


def _link_accepted_cells(members: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return match rows for cell pairs in which every point of one cell matches every point of the other."""
    symmetric_pairs = accepted.select("x", "y").union(
        accepted.filter("x != y").select("y", "x")
    )
    cell_counts = symmetric_pairs.groupBy("x.cell").agg(
        F.sum("y.weight").alias("n_partners"), F.min("x.node").alias("other")
    )
    matched = lookup_join(members, materialize(cell_counts), ["cell"], "node").filter(
        "n_partners > 0"
    )
    return matched.select("node", "n_partners", "other").union(
        accepted.selectExpr("x.node", "0L", "y.node AS other")
    )


def _link_leaves(points: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return match rows for pairs ``(a, b)`` of leaf cells, building each cell's cover tree only once."""
    trees = materialize(
        points.groupBy("cell").applyInArrow(_build_cover_tree, "cell long, tree binary")
    )
    tree_pairs = pairs.join(trees.toDF("a", "a_tree"), "a").join(
        trees.toDF("b", "b_tree"), "b"
    )
    return tree_pairs.mapInArrow(
        partial(_traverse_tree_pairs, min_cosine),
        "node long, n_partners long, other long",
    )


def _build_cover_tree(points: pa.Table) -> pa.Table:
    points = points.sort_by("node")
    tree = cover_tree.build(
        points["node"].to_numpy(), points["weight"].to_numpy(), _unit_vectors(points)
    )
    return pa.table({"cell": points["cell"][:1], "tree": [pickle.dumps(tuple(tree))]})


def _traverse_tree_pairs(
    min_cosine: float, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for i in range(len(batch)):
            a, b = (
                CoverTree(*pickle.loads(batch[name][i].as_buffer()))
                for name in ("a_tree", "b_tree")
            )
            matches = cover_tree.link(
                a, a if batch["a"][i] == batch["b"][i] else b, min_cosine
            )
            yield pa.record_batch(list(matches), ["node", "n_partners", "other"])
