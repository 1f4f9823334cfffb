"""Tests for cover trees and embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from flyleaf.llm import cover_tree, embedding_dedup, queries, queries_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force, made_up

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(rng, n_points, n_dimensions):
    """Generate clustered unit vectors with noise ranging from far below to far above any threshold."""
    centres = rng.normal(size=(5, n_dimensions))[rng.integers(5, size=n_points)]
    points = centres + rng.choice(
        [0, 1e-9, 1e-3, 0.1, 0.25, 3], (n_points, 1)
    ) * rng.normal(size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points, first_id=0):
    return cover_tree.build(
        first_id + np.arange(len(points)), 1 + np.arange(len(points)) % 3, points
    )


def edge_case_vectors():
    rng = np.random.default_rng(2)
    chain = [[math.cos(step / 3), math.sin(step / 3), 0.0] for step in range(15)]
    parallel = [[3.0 * factor, 1.0 * factor, -2.0 * factor] for factor in range(1, 70)]
    extreme = [
        [3e200, 1e200, -2e200],
        [3e-200, 1e-200, -2e-200],
        [3.0, 1.0],
        [1.0] * 5000,
        [1.0] * 4999 + [2.0],
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [3.0, None, -2.0],
        [3.0, math.nan, -2.0],
        [math.inf, 1.0, -2.0],
    ]
    vectors = [
        *make_clustered_vectors(rng, 400, 8).tolist(),
        *chain,
        *parallel,
        *extreme,
        *invalid,
        *invalid,
    ]
    rows = [
        (int(i), vector, 1) for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [
        (1000 + i, vector, [2, None][i % 2]) for i, vector in enumerate(vectors[:40])
    ]
    return [
        *rows,
        rows[0],
        rows[-1],
        (None, parallel[0], 1),
        (None, [1.0], 3),
        (None, [2.0], 3),
        (None, None, None),
    ]


def table(spark, rows):
    conflicting_columns = ("key", "cell", "node", "weight", "size", "n_links", "least")
    return spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", *(f"'x' AS {name}" for name in conflicting_columns)
    )


@pytest.mark.parametrize("n_dimensions", [1, 2, 5, 64])
def test_tree_satisfies_nesting_covering_and_separation_invariants(n_dimensions):
    tree = build_cover_tree(
        make_clustered_vectors(np.random.default_rng(0), 300, n_dimensions)
    )
    assert sorted(tree.start[tree.radius == 0]) == sorted(tree.ids) == list(range(300))
    for node in np.flatnonzero(tree.radius > 1e-5):
        node_points, (children, _) = tree.points[
            tree.start[node] : tree.stop[node]
        ], tree.children(np.array([node]))
        max_child_radius = 2 ** math.ceil(math.log2(tree.radius[node] - 1e-6)) / 2
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node], abs=1e-7)
        assert [*tree.start[children], tree.stop[node]] == [
            tree.start[node],
            *tree.stop[children],
        ]
        assert tree.radius[children].max() <= max_child_radius
        centres = tree.points[tree.start[children]]
        assert (
            np.linalg.norm(centres[:, None] - centres, axis=2) <= max_child_radius
        ).sum() == len(children)


@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.93, 0.9999])
@pytest.mark.parametrize("n_dimensions", [2, 5, 64])
def test_traversal_covers_each_similar_pair_exactly_once(n_dimensions, min_cosine):
    points = make_clustered_vectors(np.random.default_rng(1), 400, n_dimensions)
    a = build_cover_tree(points[:250])
    b = build_cover_tree(points[250:], 250)
    cover_counts = np.zeros((250, 150), int)
    is_similar = a.points @ b.points.T >= min_cosine
    for rows, columns, accepted in cover_tree.traverse(a, b, min_cosine):
        for row, column in np.argwhere(accepted):
            x, y = rows[row], columns[column]
            cover_counts[a.start[x] : a.stop[x], b.start[y] : b.stop[y]] += 1
    assert (cover_counts == is_similar).all()
    weights = zip([*a.ids, *b.ids], [*is_similar @ b.weights, *a.weights @ is_similar])
    assert dict(zip(*cover_tree.link(a, b, min_cosine)[:2])) == {
        i: weight for i, weight in weights if weight
    }


def test_radius_bounds_prune_most_comparisons_on_clustered_data():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(20, 64)), 100, axis=0) + 0.05 * rng.normal(
        size=(2000, 64)
    )
    tree = build_cover_tree(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert sum(block.size for *_, block in cover_tree.traverse(tree, tree, 0.93)) < 2000
    assert (cover_tree.link(tree, tree, 0.93)[1] >= 199).sum() == 2000


@pytest.mark.parametrize(
    ("min_cosine", "cell_size", "settings"),
    [(0.93, 2048, {}), (0.93, 60, made_up.NO_BROADCAST_CONF), (0.999, 25, {})],
)
def test_groups_match_brute_force(spark, configured, min_cosine, cell_size, settings):
    rows = edge_case_vectors()
    with configured(settings):
        groups_df = embedding_dedup.find_groups(
            table(spark, rows), min_cosine, cell_size
        )
        assert_rows_equal(groups_df, brute_force.cluster_vectors(rows, min_cosine))


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.000000001], 0)]
    groups_df = embedding_dedup.find_groups(table(spark, rows), min_cosine=0.6)
    assert_rows_equal(groups_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_link_leaves = embedding_dedup._link_leaves

    def link_leaves_spy(points, pairs, min_cosine):
        pair_counts.append(pairs.count())
        return original_link_leaves(points, pairs, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_link_leaves", link_leaves_spy)
    rng = np.random.default_rng(4)
    points = [
        *(rng.normal(size=32) + 0.03 * rng.normal(size=(5000, 32))).tolist(),
        *rng.normal(size=(20, 32)).tolist(),
    ]
    groups_df = embedding_dedup.find_groups(
        table(spark, [(i, point, 0) for i, point in enumerate(points)]), cell_size=200
    )
    assert_rows_equal(
        groups_df,
        [(i, 4999, 0, i == 0) if i < 5000 else (i, 0, i, True) for i in range(5020)],
    )
    assert pair_counts[0] < (5000 / 200) ** 2 / 2


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(embedding_dedup.find_groups(table(spark, [])), [])


def test_query_matches_reference_sql(spark, sample_tables, tmp_path):
    embeddings_df = queries.read_table(spark, sample_tables, "embeddings")
    noise_expr = "transform(embedding, (value, i) -> float(value + hash(vec_id, i) % (vec_id + 1) / 3000)) AS embedding"
    with_duplicates_df = embeddings_df.union(
        embeddings_df.selectExpr("-1 - vec_id", noise_expr, "label")
    )
    with_duplicates_df.toPandas().to_parquet(tmp_path / "embeddings.parquet")
    result_df = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_VECTORS_SQL, str(tmp_path))
    assert 0 < result_df.where("NOT kept").count() < embeddings_df.count()
