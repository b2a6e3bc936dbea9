"""Top-k retrieval for one query over one segment, combining term-at-a-time and document-at-a-time scoring.

Short posting lists are cheap to scan and their rare terms contribute most of the score, so they are
summed into accumulators first. The accumulators then act as one more posting list, bounded by their
maximum, in a MaxScore traversal that skips through the long lists. Results match exhaustive scoring.
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np


class ScoredPostingList(NamedTuple):
    """Ascending document numbers, their score contributions, and an upper `bound` on those contributions."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int


class PostingCursor:
    """A forward-only cursor over a posting list. `doc` is the current document, or infinity once exhausted."""

    def __init__(self, postings: ScoredPostingList):
        self._docs = memoryview(postings.docs)
        self._scores = memoryview(postings.scores)
        self.bound = postings.bound
        self._move_to(0)

    def take(self, doc: int) -> int:
        """Advance past `doc` and return its score in this list, or 0 if it is absent."""
        if self.doc < doc:
            self._move_to(bisect_left(self._docs, doc, self._place))
        if self.doc > doc:
            return 0
        self._move_to(self._place + 1)
        return self._scores[self._place - 1]

    def _move_to(self, position: int) -> None:
        self._place, self.doc = position, (
            self._docs[position] if position < len(self._docs) else inf
        )


def find_top_scores(
    posting_lists: Sequence[ScoredPostingList], num_docs: int, k: int, long_share: float
) -> list[tuple[int, int]]:
    """Return the top `k` (document, score) pairs with positive scores, by descending score then ascending document.

    A posting list is long if it contains more than `long_share` of the segment's `num_docs` documents.
    """
    long_lists = [
        postings
        for postings in posting_lists
        if len(postings.docs) > long_share * num_docs
    ]
    partial_scores = np.zeros(num_docs, np.int64)
    for postings in posting_lists:
        if len(postings.docs) <= long_share * num_docs:
            partial_scores[postings.docs] += postings.scores
    threshold = _initial_score_threshold(partial_scores, long_lists, k)
    candidates = np.flatnonzero(
        partial_scores
        >= max(threshold - sum(postings.bound for postings in long_lists), 1)
    )
    return _max_score_search(
        [
            *long_lists,
            ScoredPostingList(
                candidates, partial_scores[candidates], int(partial_scores.max())
            ),
        ],
        k,
        threshold,
    )


def _initial_score_threshold(
    partial_scores: np.ndarray, long_lists: Sequence[ScoredPostingList], k: int
) -> int:
    """Return the lowest full score among the top `k` documents by partial score, or 1 if that is higher."""
    if len(partial_scores) < k:
        return 1
    top_docs = np.argpartition(-partial_scores, k - 1)[:k].astype(np.int32)
    scores = partial_scores[top_docs]
    for postings in long_lists:
        positions = np.minimum(
            np.searchsorted(postings.docs, top_docs), len(postings.docs) - 1
        )
        scores += postings.scores[positions] * (postings.docs[positions] == top_docs)
    return max(int(scores.min()), 1)


def _max_score_search(
    posting_lists: Sequence[ScoredPostingList], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Run MaxScore. Non-essential lists, whose bounds sum to less than the threshold, are only probed for scores."""
    cursors = sorted(map(PostingCursor, posting_lists), key=lambda cursor: cursor.bound)
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap = []
    while essential := cursors[bisect_left(cumulative_bounds, threshold) :]:
        doc = min(cursor.doc for cursor in essential)
        if doc == inf:
            break
        score, remaining = sum(cursor.take(doc) for cursor in essential), len(
            cursors
        ) - len(essential)
        while remaining and score + cumulative_bounds[remaining - 1] >= threshold:
            remaining -= 1
            score += cursors[remaining].take(doc)
        if score >= threshold:
            (heappush if len(heap) < k else heappushpop)(heap, (score, -doc))
            if len(heap) == k:
                threshold = heap[0][0] + 1
    return [(-doc, score) for score, doc in sorted(heap, reverse=True)]
