"""Cluster similar lines within tiles, which are bounded-size sets of lines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.batches import Batches, flatten_list_column
from tierline.llm.components import union_find
from tierline.llm.lines import WORD_DTYPE, max_allowed_edits, are_similar

_WORD_BITS, _RUN_BITS = 1024, 2048
# Batch sizes that bound memory use: pairs per prefilter batch and words per verification batch.
_PAIRS_AT_ONCE, _WORDS_AT_ONCE = 20_000, 150_000


def find_spanning_edges(lines: pa.Table, similarity: float) -> pa.Table:
    """Return one edge per group merged into another. Each line has a `tile`, its group's `root` and its `words`.

    `tile` may be a list, so a line in many tiles carries its words only once. Within a tile, lines are sorted
    by length and compared with neighbours at increasing offsets, skipping those already in the same group.
    Merging near-duplicates therefore takes about one comparison each.
    """
    sizes = (
        pc.binary_length(lines["words"]).to_numpy().astype(np.int64)
        // WORD_DTYPE.itemsize
    )
    words = np.frombuffer(b"".join(lines["words"].to_numpy()), WORD_DTYPE)
    starts = np.cumsum(sizes) - sizes
    bitmaps, (roots, initial_groups) = _LineBitmaps(words, sizes), np.unique(
        lines["root"], return_inverse=True
    )
    sorted_lines, window_ends = _sort_tile_lines(
        lines["tile"].combine_chunks(), sizes, initial_groups, similarity
    )

    parents = np.arange(len(roots))
    rows = np.arange(len(sorted_lines))
    sorted_groups = initial_groups[sorted_lines]
    offset = 1
    while len(
        rows := _filter_pending_rows(rows, parents[sorted_groups], window_ends, offset)
    ):
        offsets = np.arange(
            offset, offset + np.clip(_PAIRS_AT_ONCE // len(rows), 1, offset)
        )
        pairs = np.column_stack(
            [np.repeat(rows, len(offsets)), (rows[:, None] + offsets).ravel()]
        )
        pairs = sorted_lines[pairs[pairs[:, 1] < window_ends[pairs[:, 0]]]]
        cross_group_chunks = np.array_split(
            pairs[np.not_equal(*parents[initial_groups[pairs.T]])],
            len(pairs) // _PAIRS_AT_ONCE + 1,
        )
        pairs = np.concatenate(
            [bitmaps.screened(chunk, similarity) for chunk in cross_group_chunks]
        )
        for chunk in np.array_split(
            pairs, sizes[pairs[:, 1]].sum() // _WORDS_AT_ONCE + 1
        ):
            edges = chunk[are_similar(words, starts[chunk], sizes[chunk], similarity)]
            merged_groups, new_parents = union_find(parents[initial_groups[edges.T]])
            parents[merged_groups] = new_parents
            parents = parents[parents]
        offset = offsets[-1] + 1
    return pa.table({"node": roots, "root": roots[parents]}).filter(
        roots != roots[parents]
    )


def telling_words(batches: Batches, weights: np.ndarray, similarity: float) -> Batches:
    """Replace each line's `words` and its group's common words (`usual`) with prefix-filter tokens (`telling`).

    Under a global word order, two similar lines must share a word within their short prefixes. Words not
    in `usual` sort first, by increasing frequency, so lines that only share a template share no prefix token.
    """
    for batch in batches:
        prefixes = []
        for line_words, common_words in zip(
            batch["words"].to_pylist(), batch["usual"].to_pylist()
        ):
            words = np.frombuffer(line_words, WORD_DTYPE)
            order = np.lexsort(
                [
                    words,
                    weights[words % len(weights)],
                    np.isin(words, np.frombuffer(common_words, WORD_DTYPE)),
                ]
            )
            prefixes.append(
                np.unique(
                    words[order[: max_allowed_edits(len(words), similarity) + 1]]
                ).astype(np.int64)
            )
        yield batch.drop_columns(["words", "usual"]).append_column(
            "telling", pa.array(prefixes, pa.list_(pa.int64()))
        )


class _LineBitmaps:
    """Per-line bitmaps of hashed words and word bigrams, used to prefilter candidate pairs."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self._sizes = sizes
        line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        is_bigram = line[1:] == line[:-1]
        self._words = self._bits(line, words, _WORD_BITS)
        self._runs = self._bits(
            line[1:][is_bigram], (3 * words[:-1] + words[1:])[is_bigram], _RUN_BITS
        )

    def screened(self, pairs: np.ndarray, similarity: float) -> np.ndarray:
        """Return the (shorter, longer) line pairs that may reach the similarity threshold.

        Each word of length difference costs an edit, as does each word found only in the shorter line.
        A substitution changes at most four bigrams, and an insertion at most three.
        """
        shorter, longer = pairs.T
        max_edits = max_allowed_edits(self._sizes[longer], similarity)
        size_diff = self._sizes[longer] - self._sizes[shorter]
        candidates = np.flatnonzero(
            size_diff + _count_bits(self._words[shorter] & ~self._words[longer])
            <= max_edits
        )
        bigram_diff = _count_bits(
            self._runs[shorter[candidates]] ^ self._runs[longer[candidates]]
        )
        return pairs[
            candidates[bigram_diff + size_diff[candidates] <= 4 * max_edits[candidates]]
        ]

    def _bits(self, line: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
        bitmaps = np.zeros((len(self._sizes), width // 64), np.uint64)
        bit_indices = line * width + hashes % width
        np.bitwise_or.at(
            bitmaps.ravel(), (bit_indices >> 6).view(np.int64), 1 << (bit_indices & 63)
        )
        return bitmaps


def _sort_tile_lines(
    tiles: pa.Array, sizes: np.ndarray, groups: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices sorted by tile and length, and the exclusive end of each one's candidate window."""
    tiles, counts = (
        flatten_list_column(tiles)
        if pa.types.is_list(tiles.type)
        else (tiles.to_numpy(), 1)
    )
    line_indices = np.repeat(np.arange(len(sizes)), counts)
    order = np.lexsort([groups[line_indices], sizes[line_indices], tiles])
    tiles = np.unique(tiles[order], return_inverse=True)[1] << 32
    sizes = sizes[line_indices[order]]
    size_limits = np.minimum(sizes / similarity + 2, 2**31).astype(np.int64)
    return line_indices[order], np.searchsorted(tiles + sizes, tiles + size_limits)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _filter_pending_rows(
    rows: np.ndarray, groups: np.ndarray, window_ends: np.ndarray, offset: int
) -> np.ndarray:
    """Return the rows whose candidate window has a line from another group at least `offset` positions ahead."""
    rows = rows[rows + offset < window_ends[rows]]
    run_ids = np.cumsum(np.diff(groups, prepend=0) != 0)
    return rows[
        (groups[rows] != groups[rows + offset])
        | (run_ids[rows + offset] != run_ids[window_ends[rows] - 1])
    ]
