"""Vectorized BK-trees over 64-bit fingerprints, stored as flat arrays that can be serialized in Spark rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tierline.llm.bits import hamming_distance

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class BKForest:
    """Concatenated BK-trees of the given `sizes`, each stored in breadth-first order.

    A node's entry in `edges` is 65 times its parent's index within the tree, plus its Hamming distance to
    that parent. Entries are sorted within each tree, so the children in a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray
    sizes: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, sizes: np.ndarray) -> BKForest:
        """Build one tree per contiguous group of distinct fingerprints, adding a level to all trees per iteration."""
        roots = np.cumsum(sizes) - sizes
        tree_ids = np.repeat(np.arange(len(sizes)), sizes)
        parent, levels = roots[tree_ids], [roots]
        pending = np.delete(np.arange(len(tree_ids)), roots)
        parent_rank = tree_ids[pending]
        while len(pending):
            edge_keys = parent_rank * _NUM_DISTANCES + hamming_distance(
                fingerprints[pending], fingerprints[parent[pending]]
            )
            _, first_idx, child_rank = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            levels.append(pending[first_idx])
            pending = np.delete(pending, first_idx)
            parent_rank = np.delete(child_rank, first_idx)
            parent[pending] = levels[-1][parent_rank]
        order = np.concatenate(levels)
        order = order[np.argsort(tree_ids[order], kind="stable")]
        index_in_tree = np.argsort(order) - roots[tree_ids]
        edges = index_in_tree[parent] * _NUM_DISTANCES + hamming_distance(
            fingerprints, fingerprints[parent]
        )
        return cls(fingerprints[order], edges[order], sizes)

    def search(
        self, queries: np.ndarray, queries_per_tree: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each tree with its own group of queries, yielding (query, match) pairs within `radius` in bounded batches.

        By the triangle inequality, a query at distance d from a node can only match in subtrees whose
        edge distance is between d - radius and d + radius.
        """
        roots = np.cumsum(self.sizes) - self.sizes
        edges = self.edges + np.repeat(roots, self.sizes) * _NUM_DISTANCES
        stack = [(queries, np.repeat(roots, queries_per_tree))]
        while stack:
            query, node = stack.pop()
            if len(node) > _VISIT_BATCH_SIZE:
                stack.append((query[_VISIT_BATCH_SIZE:], node[_VISIT_BATCH_SIZE:]))
                query = query[:_VISIT_BATCH_SIZE]
                node = node[:_VISIT_BATCH_SIZE]
            distance = hamming_distance(query, self.nodes[node])
            yield query[distance <= radius], self.nodes[node[distance <= radius]]
            first_child = np.searchsorted(
                edges, node * _NUM_DISTANCES + np.maximum(distance - radius, 1)
            )
            child_counts = (
                np.searchsorted(
                    edges,
                    node * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                    "right",
                )
                - first_child
            )
            if total_children := child_counts.sum():
                offsets = np.repeat(
                    first_child - (np.cumsum(child_counts) - child_counts), child_counts
                )
                stack.append(
                    (
                        np.repeat(query, child_counts),
                        np.arange(total_children) + offsets,
                    )
                )
