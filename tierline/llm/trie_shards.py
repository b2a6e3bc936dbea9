"""Build the trie for one range shard of conversations from padded matrices of turn ids."""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tierline.llm.batches import to_list_array, flatten_list_column

DIGEST_BYTES = 16
SHARD_NODES_SCHEMA = (
    "shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, words long, digest binary, ended array<long>, edge binary, parent_edge binary, path_words long"
)

# Trie levels per matrix. The cap keeps one long conversation from inflating the padding of all the others.
_MATRIX_DEPTHS = 16
_PADDING = -1


def build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build `SHARD_NODES_SCHEMA` rows from conversations with a `conv_id`, a `path` of turn digests and `words` per turn.

    Only boundary nodes, those on the shard's minimum or maximum path, can also appear in other shards.
    They get an `edge` (a digest of their full prefix) and `path_words` (the word count of that prefix).
    """
    shard = shard.sort_by("conv_id")
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].to_pylist()
    turn_words, sizes = flatten_list_column(shard["words"].combine_chunks())
    digests = pa.Array.from_buffers(
        pa.binary(DIGEST_BYTES), len(turn_words), [None, pa.py_buffer(b"".join(paths))]
    )
    trie = _Trie(conv_ids, digests.dictionary_encode().indices.to_numpy(), sizes)

    node_words = np.append(0, turn_words[trie.last_turn[1:]]).astype(np.int64)
    child_counts = np.bincount(trie.parent[1:], minlength=len(node_words))
    is_root = trie.depth == 0
    boundary_digests, path_words = trie.edges(
        [paths.index(min(paths)), paths.index(max(paths))], paths, node_words
    )
    ids_by_end_node = conv_ids[np.argsort(trie.end, kind="stable")]
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(node_words)),
            "conv_id": trie.lowest_member,
            "depth": trie.depth,
            "parent_conv_id": pa.array(trie.lowest_member[trie.parent], mask=is_root),
            "n_convs": trie.members,
            "n_children": child_counts,
            "n_leaves": trie.subtree_sums(child_counts == 0),
            "saved_tokens": trie.subtree_sums((trie.members - 1) * node_words),
            "words": node_words,
            "digest": digests.take(pa.array(trie.last_turn, mask=is_root)).cast(
                pa.binary()
            ),
            "ended": to_list_array(
                ids_by_end_node, np.bincount(trie.end, minlength=len(node_words))
            ),
            "edge": boundary_digests,
            "parent_edge": boundary_digests.take(pa.array(trie.parent, mask=is_root)),
            "path_words": path_words,
        }
    )


class _Trie:
    """An array-backed trie in level order, with siblings adjacent. `end` holds each conversation's terminal node."""

    def __init__(self, conv_ids: np.ndarray, turn_ids: np.ndarray, sizes: np.ndarray):
        self._conv_ids = conv_ids
        self._turn_ids = turn_ids
        self._sizes = sizes
        self._first_turns = np.cumsum(sizes) - sizes
        self._count = 1
        self.end = np.zeros(len(sizes), np.int64)
        node_blocks = [np.array([[0], [0], [0], [conv_ids.min()], [len(sizes)]])]
        active_rows = np.arange(len(sizes))
        for start in range(0, sizes.max(), _MATRIX_DEPTHS):
            active_rows = active_rows[sizes[active_rows] > start]
            node_blocks.append(
                self._descend(
                    active_rows,
                    np.arange(
                        start, min(start + _MATRIX_DEPTHS, sizes[active_rows].max())
                    ),
                )
            )
        self.depth, self.parent, self.last_turn, self.lowest_member, self.members = (
            np.hstack(node_blocks)
        )

    def _descend(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build the nodes for the turns at consecutive `positions`, continuing from each row's current node."""
        turns = self._first_turns[rows, None] + positions
        is_valid = positions < self._sizes[rows, None]
        matrix = np.column_stack(
            [
                self.end[rows],
                np.where(is_valid, self._turn_ids.take(turns, mode="clip"), _PADDING),
            ]
        )
        order = np.lexsort(matrix.T[::-1])
        rows = rows[order]
        turns = turns[order].T
        is_valid = is_valid[order].T
        matrix = matrix[order]

        differs_from_prev = np.ones(matrix.shape, bool)
        differs_from_prev[1:] = matrix[1:] != matrix[:-1]
        is_run_start = np.logical_or.accumulate(differs_from_prev, axis=1)[:, 1:].T
        run_starts = np.flatnonzero(is_run_start)
        is_node = is_run_start & is_valid
        min_conv_ids = np.minimum.reduceat(
            np.tile(self._conv_ids[rows], len(positions)), run_starts
        )
        conv_counts = np.add.reduceat(is_valid.ravel(), run_starts, dtype=np.int64)

        node_ids = self._count - 1 + np.cumsum(is_node).reshape(is_node.shape)
        parents = np.vstack([matrix[:, 0], node_ids[:-1]])
        self._count += is_node.sum()
        self.end[rows] = node_ids[is_valid.sum(axis=0) - 1, np.arange(len(rows))]
        depths = np.repeat(positions + 1, is_node.sum(axis=1))
        return np.stack(
            [
                depths,
                parents[is_node],
                turns[is_node],
                min_conv_ids[conv_counts > 0],
                conv_counts[conv_counts > 0],
            ]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return each node's value plus the values of all its descendants."""
        sums = values.astype(np.int64)
        level_offsets = np.searchsorted(self.depth, np.arange(1, self.depth[-1] + 2))
        for end, start in pairwise(level_offsets[::-1]):
            sibling_offsets = np.flatnonzero(
                np.diff(self.parent[start:end], prepend=-1)
            )
            sums[self.parent[start + sibling_offsets]] += np.add.reduceat(
                sums[start:end], sibling_offsets
            )
        return sums

    def edges(
        self, rows: list[int], paths: list[bytes], node_words: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the prefix digest and prefix word count of the nodes on the paths of `rows`; null and 0 for other nodes."""
        digests = [b"", *[None] * (len(node_words) - 1)]
        path_words = np.zeros(len(node_words), np.int64)
        for row in rows:
            path_to_root = [self.end[row]]
            while path_to_root[-1]:
                path_to_root.append(self.parent[path_to_root[-1]])
            for position, (parent, node) in enumerate(pairwise(reversed(path_to_root))):
                turn_digest = paths[row][
                    position * DIGEST_BYTES : (position + 1) * DIGEST_BYTES
                ]
                digests[node] = blake2b(
                    digests[parent] + turn_digest, digest_size=DIGEST_BYTES
                ).digest()
                path_words[node] = path_words[parent] + node_words[node]
        return pa.array(digests, pa.binary()), path_words
