"""Test cover trees and their similarity join against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np
import pytest

from shoplake.llm.cover_tree import CoverTree, build_levels, chord_distance, join_trees
from shoplake.llm.embedding_dedup import find_similar_vectors
from shoplake.llm.queries import SIMILAR_EMBEDDINGS_SQL, similar_embeddings
from tests.llm.support import (
    query_corpus,
    label_connected_components,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors around a few cluster centres, with noise ranging from zero to large."""
    rng = np.random.default_rng(seed)
    noise_scales = rng.choice([0, 1e-6, 0.01, 0.2, 0.3, 3], (count, 1))
    centres = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    points = centres + noise_scales * rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_dedup(
    points: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    adjacency = (points @ points.T >= threshold) & (labels[:, None] == labels)
    component_ids = label_connected_components(
        range(len(points)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in component_ids
    ]


def test_levels_satisfy_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(1, 500, 4)
    levels = build_levels(points)
    distances = chord_distance(points @ points.T)
    for depth, (centres, child_centres) in enumerate(zip(levels, levels[1:])):
        net, radius = np.unique(centres), 2 / 2**depth
        assert (
            set(net) <= set(child_centres)
            and (distances[child_centres, centres] <= radius + 1e-7).all()
        )
        assert (
            distances[np.ix_(net, net)] + 9 * np.eye(len(net)) > radius - 1e-7
        ).all()


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93, 0.9999])
@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_tree_join_returns_exact_neighbour_counts_and_components(dimensions, threshold):
    points = generate_clustered_vectors(dimensions, 500, dimensions)
    weights = np.arange(500) % 3 + 1
    sides = slice(200), slice(200, None)
    left, right = (
        CoverTree(points[side], weights[side], build_levels(points[side]))
        for side in sides
    )
    neighbour_counts, component_ids = join_trees(left, right, threshold)
    adjacency = left.points @ right.points.T >= threshold
    assert neighbour_counts.tolist() == [
        *(adjacency @ right.weights),
        *(left.weights @ adjacency),
    ]
    assert dict(enumerate(component_ids)) == label_connected_components(
        range(500), ((a, 200 + b) for a, b in zip(*np.nonzero(adjacency)))
    )


@pytest.mark.parametrize(("dimensions", "within"), [(3, "label"), (32, None)])
def test_labels_spanning_many_cells_match_brute_force(spark, dimensions, within):
    points = generate_clustered_vectors(2, 900, dimensions)
    labels = np.minimum(np.arange(900) % 40, 2)
    vectors = table(
        spark,
        "vec_id long, embedding array<double>, label int",
        zip(range(900), points * 7, labels),
    )
    expected = brute_force_dedup(points, labels * (within is not None), 0.93)
    assert_same_rows(
        find_similar_vectors(vectors, within=within, cell_size=50), expected
    )


@pytest.mark.parametrize("tasks", [1, 23])
def test_result_is_independent_of_cell_to_tile_assignment(spark, tasks):
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    points = generate_clustered_vectors(4, 400, 16)
    vectors = table(
        spark,
        "vec_id long, embedding array<double>, label int",
        zip(range(400), points, 400 * [1]),
    )
    assert_same_rows(
        find_similar_vectors(vectors, cell_size=60),
        brute_force_dedup(points, np.ones(400), 0.93),
    )


def test_equidistant_vectors_are_split_into_cells(spark):
    points = np.hstack([np.full((150, 1), 0.8), 0.6 * np.eye(150)])
    vectors = table(
        spark, "embeddings", [(vec_id, point, 1) for vec_id, point in enumerate(points)]
    )
    assert_same_rows(
        find_similar_vectors(vectors, threshold=0.6, cell_size=40),
        brute_force_dedup(points, np.ones(150), 0.6),
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        (vec_id, point, [None, 1, 2][vec_id % 3])
        for vec_id, point in enumerate(generate_clustered_vectors(3, 300, 4))
    ]
    rows += [
        (-n, vector, 1)
        for n, vector in enumerate(
            2 * [None, [0] * 4, [1, 1, 1, None], [1, 1, 1, nan]], 1
        )
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=rows)
    assert_same_rows(
        similar_embeddings(spark, corpus_dir),
        query_corpus(corpus_dir, SIMILAR_EMBEDDINGS_SQL),
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate([*invalid, *invalid, [1.0, 1.0, 0.0]], 10)
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1.1e-300], 1),
    ]
    expected += [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, False),
        (2, 3, 1, False),
    ]
    vectors = with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>, label int", rows)
    )
    assert_same_rows(find_similar_vectors(vectors), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, "embeddings", [])).isEmpty()
