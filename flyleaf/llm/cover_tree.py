"""Cover tree construction and dual-tree traversal over the unit vectors of a cell.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The metric is Euclidean
distance between unit vectors, which satisfies the triangle inequality and decreases as cosine similarity increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Exceeds the rounding error of any distance or sum of distances. Bounds apply only if they hold by this margin.
DISTANCE_TOLERANCE = 1e-6

# Exceeds the rounding error of a cosine similarity.
_TIE_TOLERANCE = 1e-12


class CoverTree(NamedTuple):
    """Array-backed cover tree with node 0 as the root.

    Node ``i`` covers ``points[start[i]:stop[i]]``, all within ``radius[i]`` of its centre, the first point.
    Its children are nodes ``first_child[i]`` to ``last_child[i]`` inclusive; a leaf is its own child.
    ``weights`` holds the number of rows that each point represents.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    last_child: np.ndarray

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
        counts = self.last_child[nodes] - self.first_child[nodes] + 1
        parents = np.repeat(np.arange(len(nodes)), counts)
        return (
            np.arange(len(parents))
            + (self.last_child[nodes] + 1 - counts.cumsum())[parents],
            parents,
        )

    def node_weights(self) -> np.ndarray:
        prefix_sums = np.append(0, self.weights.cumsum())
        return prefix_sums[self.stop] - prefix_sums[self.start]

    def sum_over_ancestors(self, values: np.ndarray, skip: int = 0) -> np.ndarray:
        """For each point, sum ``values`` over the nodes that cover it, excluding each node's first ``skip`` points."""
        deltas = np.zeros(len(self.ids) + 1, np.int64)
        np.add.at(deltas, self.start + skip, values)
        np.add.at(deltas, self.stop, -values)
        return deltas.cumsum()[:-1]


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build(ids: np.ndarray, weights: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree whose radii halve at each level, skipping levels where a node would have a single child.

    A node's children cover it with balls whose radius is the next power of two below its own, and their
    centres are separated by more than that radius. The first child shares its parent's centre.
    """
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    node_attrs = []
    for node, (start, stop) in enumerate(spans):
        if stop - start == 1:
            node_attrs.append((0.0, node, node))
            continue
        node_points = points[order[start:stop]]
        cosines = node_points @ node_points.T
        radius = max(float(cosine_to_distance(cosines[0].min())), DISTANCE_TOLERANCE)
        centres = np.arange(len(node_points))
        if radius > 2 * DISTANCE_TOLERANCE:
            child_radius = 2.0 ** (np.ceil(np.log2(radius - DISTANCE_TOLERANCE)) - 1)
            _assign_centres(cosines >= 1 - child_radius**2 / 2, centres)
        by_centre = np.argsort(centres, kind="stable")
        order[start:stop] = order[start:stop][by_centre]
        boundaries = (
            start + np.flatnonzero(np.diff(centres[by_centre], prepend=-1, append=-1))
        ).tolist()
        node_attrs.append((radius, len(spans), len(spans) + len(boundaries) - 2))
        spans += zip(boundaries, boundaries[1:])
    return CoverTree(
        ids[order],
        weights[order],
        points[order],
        *map(np.array, (*zip(*spans), *zip(*node_attrs))),
    )


def _assign_centres(is_close: np.ndarray, centres: np.ndarray) -> None:
    """Greedily make each unassigned point the centre of its unassigned neighbours, updating ``centres`` in place."""
    is_unassigned = np.ones(len(centres), bool)
    for point in np.flatnonzero(is_close.sum(axis=1) > 1):
        if is_unassigned[point]:
            members = point + np.flatnonzero(
                is_close[point, point:] & is_unassigned[point:]
            )
            centres[members], is_unassigned[members] = point, False


def traverse(
    a: CoverTree, b: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of nodes of ``a``, nodes of ``b``, and a mask of the node pairs whose points all match.

    Every point pair with similarity of at least ``min_cosine`` is covered by exactly one such node pair.
    A node pair is pruned if its covering radii rule out any match, accepted if even its farthest points
    must match, and otherwise expanded into its children.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.intp)
    stack = [(root, root, np.True_)]
    while stack:
        a_nodes, b_nodes, is_pending = stack.pop()
        left = a.points[a.start[a_nodes]]
        right = b.points[b.start[b_nodes]]
        cosines = left @ right.T
        # Matrix product rounding varies between blocks, so recompute values near the threshold in a fixed order.
        borderline = np.nonzero(abs(cosines - min_cosine) < _TIE_TOLERANCE)
        cosines[borderline] = _pairwise_cosines(left, right, *borderline)

        radii = a.radius[a_nodes, None] + b.radius[b_nodes]
        margin = cosine_to_distance(cosines) - max_distance
        is_resolved = (radii == 0) | (abs(margin) > radii + DISTANCE_TOLERANCE)
        yield a_nodes, b_nodes, is_pending & is_resolved & (cosines >= min_cosine)

        is_pending = is_pending & ~is_resolved
        pending_rows = np.flatnonzero(is_pending.any(axis=1))
        is_leaf = a.radius[a_nodes[pending_rows]] == 0
        for row in pending_rows[~is_leaf]:
            stack.append(
                (
                    a.children(a_nodes[[row]])[0],
                    b.children(b_nodes[is_pending[row]])[0],
                    np.True_,
                )
            )
        if is_leaf.any():
            is_pending = is_pending[pending_rows[is_leaf]]
            pending_cols = np.flatnonzero(is_pending.any(axis=0))
            children, parents = b.children(b_nodes[pending_cols])
            stack.append(
                (
                    a_nodes[pending_rows[is_leaf]],
                    children,
                    is_pending[:, pending_cols[parents]],
                )
            )


def _pairwise_cosines(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities for the indexed pairs. Results are symmetric, and exactly 1 for equal vectors."""
    products = np.zeros((3, len(left_idx)))
    for x, y in zip(left.T, right.T) if len(left_idx) else ():
        products += x[left_idx] * y[right_idx], x[left_idx] ** 2, y[right_idx] ** 2
    return np.clip(products[0] / np.sqrt(products[1] * products[2]), -1, 1)


def link(
    a: CoverTree, b: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, total match weight and component representative of each point with matches in the other tree.

    Accepted nodes are counted and merged in bulk, so the pairs in a near-duplicate cluster are never enumerated.
    If ``a`` is ``b``, each point is returned once and also matches itself.
    """
    trees, n_a_points = (a, b), len(a.ids)
    a_weights, b_weights = (tree.node_weights() for tree in trees)
    match_weights = [np.zeros(len(tree.start), np.int64) for tree in trees]
    labels = np.arange(n_a_points + len(b.ids))
    for a_nodes, b_nodes, is_match in traverse(a, b, min_cosine):
        a_idx, b_idx = np.nonzero(is_match)
        if len(a_idx):
            a_nodes, b_nodes = a_nodes[a_idx], b_nodes[b_idx]
            np.add.at(match_weights[0], a_nodes, b_weights[b_nodes])
            np.add.at(match_weights[1], b_nodes, a_weights[a_nodes])
            labels = _union_components(
                labels, a.start[a_nodes], n_a_points + b.start[b_nodes]
            )

    def propagate_to_points(skip: int) -> np.ndarray:
        return np.concatenate(
            [
                tree.sum_over_ancestors(weights, skip)
                for tree, weights in zip(trees, match_weights)
            ]
        )

    # Within a matched node, union each point after the first with its predecessor.
    counts = propagate_to_points(skip=0)
    successors = np.flatnonzero(propagate_to_points(skip=1))
    labels = _union_components(labels, successors - 1, successors)
    ids = np.append(a.ids, b.ids)
    matched = np.flatnonzero(counts[:n_a_points] if a is b else counts)
    return ids[matched], counts[matched], ids[labels[matched]]


def _union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the edges ``(src, dst)`` and label each point with its component's smallest index."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (compressed := labels[labels])).any():
            labels = compressed
    return labels
