"""Cover trees over unit vectors, with a dual-tree traversal that finds all pairs above a cosine similarity threshold.

Based on Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin et al.,
"Tree-independent dual-tree algorithms" (2013). Distances are chord lengths on the unit sphere.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shoplake.llm.batches import label_components

DISTANCE_TOLERANCE = 1e-6
"""Rounding tolerance for distance bounds, so borderline pairs are decided only by their own cosine similarity."""

_LEVELS = 10


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def farthest_first(points: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """Select centres by farthest-first traversal: each new centre is the point farthest from the previous ones.

    Yields the new centre's index, the covering radius of the centres selected so far, and the nearest centre of each
    point.
    """
    best_cosines = np.full(len(points), -np.inf)
    nearest = np.zeros(len(points), np.int32)
    centre = 0
    for _ in range(len(points)):
        centre_cosines = points @ points[centre]
        centre_cosines[centre] = np.inf
        is_closer = centre_cosines > best_cosines
        best_cosines[is_closer], nearest[is_closer] = centre_cosines[is_closer], centre
        farthest = int(best_cosines.argmin())
        yield centre, float(chord_distance(best_cosines[farthest])), nearest
        centre = farthest


def build_levels(points: np.ndarray) -> np.ndarray:
    """Build a cover tree as an array that maps each level and point to the index of its node's centre.

    Centres at level ``i`` are more than ``2 / 2**i`` apart, cover all points within that distance, and remain centres
    at all deeper levels. At the last level, every point is its own node.
    """
    nets = []
    for _, radius, nearest in farthest_first(points):
        while len(nets) < _LEVELS and (not nets or radius <= 2 / 2 ** len(nets)):
            nets.append(nearest.copy())
        if len(nets) == _LEVELS:
            break
    levels = [np.arange(len(points), dtype=np.int32)]
    for nearest in reversed(nets):
        levels.append(nearest[levels[-1]])
    return np.array(levels[::-1])


@dataclass(frozen=True)
class CoverTree:
    points: np.ndarray
    weights: np.ndarray
    """The number of identical vectors each point represents."""
    levels: np.ndarray

    @cached_property
    def radii(self) -> np.ndarray:
        """The distance from each centre to the farthest point in its node, per level; -1 for singleton nodes."""
        radii = np.full(self.levels.shape, -1.0)
        for centres, level_radii in zip(self.levels, radii):
            non_centres = np.flatnonzero(centres != np.arange(len(centres)))
            cosines = np.einsum(
                "ij,ij->i", self.points[non_centres], self.points[centres[non_centres]]
            )
            np.maximum.at(level_radii, centres[non_centres], chord_distance(cosines))
        return radii

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the centres of the given nodes' children at the next level."""
        members = self.below(level, nodes)
        return members[self.levels[level + 1][members] == members]

    def node_weights(self, level: int) -> np.ndarray:
        return np.bincount(self.levels[level], self.weights, len(self.points))

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes."""
        return np.flatnonzero(np.isin(self.levels[level], nodes))


def join_trees(
    left: CoverTree, right: CoverTree | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's weighted neighbour count in the other tree and its component, for ``left`` then ``right``.

    A node pair is pruned when its distance lower bound rules out a match, and linked in full when even its farthest
    points match. All other pairs are expanded to the next level. If ``right`` is None, this is a self-join, and a
    point's neighbour count includes all but one of the vectors it represents.
    """
    is_self_join, right = right is None, right or left
    max_distance = chord_distance(threshold)
    n_left = len(left.points)
    counts = np.zeros(n_left + len(right.points))
    edges = []
    a = b = np.zeros(1, np.int64)
    cosines = left.points[:1] @ right.points[0]
    for level in range(len(left.levels)):
        if is_self_join:
            cosines[a == b] = 1
        radius_a = left.radii[level][a]
        radius_b = right.radii[level][b]
        distances = chord_distance(cosines)
        margin = np.maximum(radius_a, 0) + np.maximum(radius_b, 0) + DISTANCE_TOLERANCE
        is_leaf_pair = (radius_a < 0) & (radius_b < 0)
        is_linked = np.where(
            is_leaf_pair, cosines >= threshold, distances + margin <= max_distance
        )
        should_expand = (
            ~is_leaf_pair & ~is_linked & (distances - margin <= max_distance)
        )

        src, dst = a[is_linked], b[is_linked]
        sides = (left, src, right.node_weights(level)[dst], 0), (
            right,
            dst,
            left.node_weights(level)[src],
            n_left,
        )
        for tree, nodes, neighbour_weights, offset in sides:
            members = tree.below(level, nodes)
            centres = tree.levels[level][members]
            counts[members + offset] += np.bincount(
                nodes, neighbour_weights, len(tree.points)
            )[centres]
            edges.append((members + offset, centres + offset))
        edges.append((src, dst + n_left))

        if not should_expand.any():
            break
        a, b, cosines = _expand_node_pairs(
            left, a[should_expand], right, b[should_expand], level, max_distance
        )
    labels = label_components(len(counts), *map(np.concatenate, zip(*edges)))
    return (counts[:n_left] - 1 if is_self_join else counts).astype(np.int64), (
        labels[:n_left] if is_self_join else labels
    )


def _expand_node_pairs(
    left: CoverTree,
    a: np.ndarray,
    right: CoverTree,
    b: np.ndarray,
    level: int,
    max_distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the child pairs of nodes ``a`` and ``b`` that may contain a match, and the cosines of their centres.

    One matrix product computes all cosines. The sum of two radii is at most twice the larger, which gives a bound for
    an entire row or column of that product, so most pairs are pruned before they are enumerated.
    """

    def get_min_cosines(tree: CoverTree, nodes: np.ndarray) -> np.ndarray:
        return (
            1
            - (max_distance + 2 * np.maximum(tree.radii[level + 1][nodes], 0)) ** 2 / 2
            - DISTANCE_TOLERANCE
        )

    children_a = left.children(level, a)
    children_b = right.children(level, b)
    cosines = left.points[children_a] @ right.points[children_b].T
    is_close = (cosines >= get_min_cosines(left, children_a)[:, None]) | (
        cosines >= get_min_cosines(right, children_b)
    )
    rows, columns = np.divmod(np.flatnonzero(is_close), len(children_b))
    children_a = children_a[rows]
    children_b = children_b[columns]
    is_parent_pair = np.zeros((len(left.points), len(right.points)), bool)
    is_parent_pair[a, b] = True
    is_candidate = is_parent_pair[
        left.levels[level][children_a], right.levels[level][children_b]
    ]
    return (
        children_a[is_candidate],
        children_b[is_candidate],
        cosines[rows[is_candidate], columns[is_candidate]],
    )
