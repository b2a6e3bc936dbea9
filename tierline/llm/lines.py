"""Encode lines of text as sequences of word hashes and compare them by edit similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tierline.llm.words import Words, normalised

ENCODED_LINE_SCHEMA = "struct<line long, words binary>"
WORD_DTYPE = np.dtype("<u4")

_UNREACHED = -(2**40)
# At this many edits, pruning pairs by their shared bigrams becomes cheaper than continuing the search.
_CHEAP_EDITS = 6


class TokenizedLines:
    """The lines that contain words, each with its source `text` index, `line_no`, word count (`size`) and `hash`."""

    def __init__(self, texts: list[str]):
        normalised_texts = [normalised(text) for text in texts]
        tokens = Words(b"\n".join(normalised_texts))
        line_indices = np.flatnonzero(tokens.per_line)
        first_lines = np.cumsum(
            [0, *(text.count(b"\n") + 1 for text in normalised_texts)]
        )
        self.text = np.searchsorted(first_lines, line_indices, "right") - 1
        self.line_no = (line_indices - first_lines[self.text]).astype(np.int32)
        self.size = tokens.per_line[line_indices]
        self.words = tokens.hashes()
        self.hash = hash_lines(self.words, self.size)


def encode_lines(lines: list[str]) -> pa.Array:
    """Encode each line as its hash and the hashes of its normalised words, packed as `WORD_DTYPE` values."""
    tokens = Words(b"\n".join(map(normalised, lines)))
    hashes = tokens.hashes()
    offsets = np.append(0, np.cumsum(tokens.per_line) * WORD_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(hashes.astype(WORD_DTYPE))]
    words = pa.Array.from_buffers(pa.binary(), len(lines), buffers)
    return pa.StructArray.from_arrays(
        [pa.array(hash_lines(hashes, tokens.per_line)), words], ["line", "words"]
    )


def hash_lines(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one hash per line, given the concatenated word hashes and each line's word count."""
    buffer = memoryview(words)
    offsets = [0, *np.cumsum(sizes).tolist()]
    return np.array(
        [
            xxh3_64_intdigest(buffer[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
        np.uint64,
    ).view(np.int64)


def max_allowed_edits(longer_size: np.ndarray | int, similarity: float) -> np.ndarray:
    """Return the largest edit distance for which `1 - edits / longer_size` is at least `similarity`."""
    edits = np.int64(longer_size * (1 - similarity)) + 1
    for _ in range(2):
        edits = edits - ((longer_size - edits) / longer_size < similarity)
    return edits


def are_similar(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, similarity: float
) -> np.ndarray:
    """Test line pairs against an edit similarity threshold. `starts` and `sizes` index `words`, one row per pair.

    This is Ukkonen's algorithm, vectorised over all pairs: for 0, 1, 2... edits it tracks the furthest position
    reached on each diagonal of the distance matrix. The cost per pair is O(length + edits^2).
    """
    similar = np.zeros(len(sizes), bool)
    active_pairs = np.arange(len(sizes))
    max_edits = max_allowed_edits(sizes.max(axis=1), similarity)
    furthest = np.zeros((len(sizes), 1), np.int64)
    for edits in count():
        (left_start, right_start), (left_size, right_size) = (
            starts[active_pairs].T,
            sizes[active_pairs].T,
        )
        diagonals = np.arange(-edits, edits + 1)
        ends = np.minimum(left_size[:, None], right_size[:, None] - diagonals)
        furthest = np.minimum(furthest, ends)
        diagonal_gap = np.abs(diagonals - (right_size - left_size)[:, None])
        rows, columns = np.nonzero(
            (furthest < ends) & (diagonal_gap <= max_edits[active_pairs, None] - edits)
        )
        offsets = furthest[rows, columns]
        positions = (
            left_start[rows] + offsets,
            right_start[rows] + offsets + diagonals[columns],
        )
        furthest[rows, columns] += _common_prefix_lengths(
            words, *positions, ends[rows, columns] - offsets
        )

        similar[active_pairs] = ((furthest == ends) & (diagonal_gap == 0)).any(axis=1)
        still_active = ~similar[active_pairs] & (edits < max_edits[active_pairs])
        if edits == _CHEAP_EDITS:
            remaining = active_pairs[still_active]
            still_active[still_active] = (
                _edit_distance_lower_bound(words, starts[remaining], sizes[remaining])
                <= max_edits[remaining]
            )
        if not still_active.any():
            return similar
        active_pairs = active_pairs[still_active]
        padded = np.full((still_active.sum(), len(diagonals) + 4), _UNREACHED)
        padded[:, 2:-2] = furthest[still_active]
        furthest = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )


def _edit_distance_lower_bound(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Bound each pair's edit distance from below by its shared word bigrams. One edit destroys at most two."""
    n_bigrams = sizes.ravel() - 1
    positions = np.arange(n_bigrams.sum()) + np.repeat(
        starts.ravel() - np.cumsum(n_bigrams) + n_bigrams, n_bigrams
    )
    n_buckets = 6 * sizes.max(axis=1)
    bucket_offsets = np.cumsum(n_buckets) - n_buckets
    bigrams_per_pair = n_bigrams.reshape(-1, 2).sum(axis=1)
    buckets = np.repeat(bucket_offsets, bigrams_per_pair) + (
        (3 * words[positions] + words[positions + 1])
        * np.repeat(n_buckets, bigrams_per_pair)
        >> 32
    )
    count_diffs = np.bincount(
        buckets,
        np.repeat(np.resize([1, -1], len(n_bigrams)), n_bigrams),
        n_buckets.sum(),
    )
    return (
        np.add.reduceat(np.abs(count_diffs), bucket_offsets) + np.ptp(sizes, axis=1)
    ) / 4


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Count the matching words from positions `left` and `right`, up to `limits`, doubling the stride each pass."""
    lengths, active, stride = (
        np.zeros(len(left), np.int64),
        np.flatnonzero(words[left] == words[right]),
        4,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(stride)
        mismatches = np.not_equal(
            *(
                words.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            )
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active, stride = (
            active[~has_mismatch & (lengths[active] < limits[active])],
            2 * stride,
        )
    return np.minimum(lengths, limits)
