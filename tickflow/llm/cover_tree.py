"""Cover trees over a block of integer vectors, with dual-tree maximum inner product search.

Based on Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). Each node has a center,
which is a vector in the block, and a radius that covers all of its descendants. ``score_bound``
gives an upper bound on the inner product between the vectors of any two nodes.
"""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)

NO_LOWER_BOUND = np.iinfo(np.int64).min

# The covering radius shrinks by this factor from parent to children. In high dimensions that would
# require almost one child per vector, so the fan-out is capped at _MAX_CHILDREN.
_SHRINK_FACTOR = 1.3
_MAX_CHILDREN = 16
_LEAF_ROWS = 64
# Relative tolerance added to upper bounds so that rounding errors never prune a true match.
_BOUND_TOLERANCE = 1e-6


def score_bound(inner_product, left_norm, left_radius, right_norm, right_radius):
    """Return an upper bound on the score between two nodes, given their centers' inner product.

    The arguments can be scalars, NumPy arrays or Spark columns.
    """
    max_norm_product = (left_norm + left_radius) * (right_norm + right_radius)
    return (
        inner_product
        - left_norm * right_norm
        + max_norm_product * (1 + _BOUND_TOLERANCE)
    )


def farthest_first(
    points: np.ndarray,
    first_center: int,
    max_centers: int,
    shrink_factor: float = np.inf,
) -> tuple[list[int], np.ndarray, float]:
    """Select up to ``max_centers`` centers by farthest-first traversal.

    Stops early once the covering radius has shrunk by ``shrink_factor``. Centers are farther apart
    than any point is from its nearest center.

    Returns the centers, each point's nearest center, and the covering radius of ``first_center``
    alone.
    """
    points = points - points[first_center]
    sq_norms = (points * points).sum(axis=1)
    centers = [first_center]
    labels = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms
    while (
        len(centers) < max_centers
        and min_sq_dists.max() > sq_norms.max() / shrink_factor**2
    ):
        center = int(min_sq_dists.argmax())
        sq_dists = sq_norms - 2 * (points @ points[center]) + sq_norms[center]
        labels[sq_dists < min_sq_dists] = len(centers)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        centers.append(center)
    return centers, labels, np.sqrt(sq_norms.max())


class CoverTree(NamedTuple):
    """An array-backed cover tree, with rows in tree order and nodes in breadth-first order.

    Node 0 is the root. Each node spans ``size`` rows from ``start``, and its ``center`` is a row
    index. It has ``children`` child nodes, stored contiguously from ``first_child``. The first
    child shares its parent's center.
    """

    ids: np.ndarray
    points: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> "CoverTree":
        order = np.argsort(ids)
        coords = points.astype(float)
        root_idx = ((coords[order] - coords.mean(axis=0)) ** 2).sum(axis=1).argmin()
        nodes = [(order[root_idx], 0, len(ids))]
        radii = []
        child_counts = []
        for center, start, size in nodes:
            rows = order[start : start + size]
            fanout = min(-(-size // _LEAF_ROWS), _MAX_CHILDREN)
            center_idx = int((rows == center).argmax())
            centers, labels, radius = farthest_first(
                coords[rows], center_idx, fanout, _SHRINK_FACTOR
            )
            radii.append(radius)
            child_counts.append(len(centers) if len(centers) > 1 else 0)
            if child_counts[-1]:
                sizes = np.bincount(labels)
                nodes += zip(
                    rows[centers],
                    start + lengths_to_offsets(sizes)[:-1],
                    sizes,
                    strict=True,
                )
                order[start : start + size] = rows[np.argsort(labels, kind="stable")]
        center, start, size = np.array(nodes).T
        return cls(
            ids=ids[order],
            points=points[order].astype(np.min_scalar_type(-abs(points).max() - 1)),
            center=np.argsort(order)[center],
            radius=np.array(radii),
            start=start,
            size=size,
            first_child=1 + lengths_to_offsets(child_counts)[:-1],
            children=np.array(child_counts),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()


def search(
    queries: CoverTree,
    data: CoverTree,
    k: int,
    lower_bounds: np.ndarray,
    skip_own: bool,
) -> np.ndarray:
    """Return each query's top ``k`` matches as (query id, data id, score) rows.

    ``lower_bounds`` holds a lower bound on each query's k-th best score, in tree order. Matches
    below the bound are excluded, and the bounds are tightened in place as better matches are found.
    Ties are broken by the smaller id.
    """
    # Float64 multiplication is much faster, and is exact as long as no sum can exceed 2 ** 53.
    norms = [
        np.linalg.norm(tree.points.astype(float), axis=1).max()
        for tree in (queries, data)
    ]
    dtype = float if norms[0] * norms[1] < 2**52 else np.int64
    query_points = queries.points.astype(dtype)
    data_points = data.points.astype(dtype)

    results = [np.empty((0, 3), np.int64)]
    for rows, leaves, upper_bounds in _find_candidate_leaf_pairs(
        queries, data, lower_bounds
    ):
        top_k, batch_size = results[0], 4
        while len(leaves):
            columns = concat_ranges(
                data.start[leaves[:batch_size]], data.size[leaves[:batch_size]]
            )
            scores = (query_points[rows] @ data_points[columns].T).astype(np.int64)
            i, j = np.divmod(
                np.flatnonzero(scores >= lower_bounds[rows, None]), len(columns)
            )
            matches = np.column_stack([rows[i], data.ids[columns[j]], scores[i, j]])
            if skip_own:
                matches = matches[queries.ids[matches[:, 0]] != matches[:, 1]]
            top_k = _keep_top_k(np.concatenate([top_k, matches]), k, lower_bounds)
            remaining = batch_size + np.flatnonzero(
                upper_bounds[batch_size:] >= lower_bounds[rows].min()
            )
            leaves = leaves[remaining]
            upper_bounds = upper_bounds[remaining]
            batch_size = batch_size * 4
        results.append(np.column_stack([queries.ids[top_k[:, 0]], top_k[:, 1:]]))
    return np.concatenate(results)


def _find_candidate_leaf_pairs(
    queries: CoverTree, data: CoverTree, lower_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse both trees, pruning pairs that cannot reach the query node's smallest lower bound.

    Yields the rows of a query leaf, their candidate data leaves and those leaves' upper bounds,
    with the leaves sorted by descending bound.
    """
    centers = data.points[data.center].astype(float)
    norms = np.linalg.norm(centers, axis=1)
    stack = [(0, np.zeros(1, np.int64))]
    while stack:
        node, candidates = stack.pop()
        rows = queries.start[node] + np.arange(queries.size[node])
        query_children = queries.first_child[node] + np.arange(queries.children[node])
        center = queries.points[queries.center[node]].astype(float)
        radius = queries.radius[node]
        while True:
            products = centers[candidates] @ center
            norm = np.linalg.norm(center)
            upper_bounds = score_bound(
                products, norm, radius, norms[candidates], data.radius[candidates]
            )
            can_match = upper_bounds >= lower_bounds[rows].min()
            candidates, upper_bounds = candidates[can_match], upper_bounds[can_match]
            # When both nodes have children, expand the one with the larger radius first.
            is_larger = data.radius[candidates] >= (
                radius if len(query_children) else 0
            )
            expand = is_larger & (data.children[candidates] > 0)
            if not expand.any():
                break
            data_children = concat_ranges(
                data.first_child[candidates[expand]], data.children[candidates[expand]]
            )
            candidates = np.concatenate([candidates[~expand], data_children])
        if len(candidates) and len(query_children):
            stack += [(child, candidates) for child in query_children]
        elif len(candidates):
            order = np.argsort(-upper_bounds)
            # Only a leaf of identical vectors can exceed _LEAF_ROWS and need multiple chunks.
            for start in range(0, len(rows), _LEAF_ROWS):
                yield rows[start : start + _LEAF_ROWS], candidates[order], upper_bounds[
                    order
                ]


def _keep_top_k(matches: np.ndarray, k: int, lower_bounds: np.ndarray) -> np.ndarray:
    matches = matches[np.lexsort((matches[:, 1], -matches[:, 2], matches[:, 0]))]
    rank = concat_ranges(1, run_lengths(run_starts(matches[:, 0])))
    lower_bounds[matches[rank == k, 0]] = matches[rank == k, 2]
    return matches[rank <= k]
