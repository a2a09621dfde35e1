"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

# The paper's coefficient: the cost of one binary search step (run in numpy) relative to one heap step.
_PROBE_COST = 0.001


class InvertedIndex:
    """Maps each element to the sorted indices of the sets containing it. Sets are arrays without duplicates."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._set_count = len(sets)
        self._elements, element_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        # Store all posting lists in one sorted array, with a trailing sentinel to keep searches in bounds.
        self._postings = np.append(
            np.sort(element_ids * len(sets) + set_ids), np.iinfo(np.int64).max
        )

    def search(
        self, query: np.ndarray, min_count: int, set_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and overlap counts of sets in `set_range` sharing at least `min_count` elements with `query`.

        A match must appear in at least `min_count - long_count` short posting lists, even if it is in every long one.
        Only the short lists are therefore merged, and the resulting candidates are looked up in the long lists.
        """
        element_ids = self._elements.searchsorted(query)
        bases = (
            element_ids[self._elements.take(element_ids, mode="clip") == query]
            * self._set_count
        )
        starts, ends = self._postings.searchsorted(
            [bases + set_range.start, bases + set_range.stop]
        )
        length_order = np.argsort(ends - starts)[np.count_nonzero(ends == starts) :]
        if len(length_order) < min_count:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        max_length = ends[length_order[-1]] - starts[length_order[-1]]
        long_count = min(
            int(min_count / (_PROBE_COST * log2(max_length) + 1)), min_count - 1
        )
        short_indices, long_indices = np.split(
            length_order, [len(length_order) - long_count]
        )
        short_lists = [
            (self._postings[starts[i] : ends[i]] - bases[i]).tolist()
            for i in short_indices
        ]
        candidates, counts = (
            np.array(list(merge_skip(short_lists, min_count - long_count)), np.int64)
            .reshape(-1, 2)
            .T
        )

        probes = np.sort(bases[long_indices])[:, None] + candidates
        counts = counts + (
            self._postings[self._postings.searchsorted(probes)] == probes
        ).sum(axis=0)
        return candidates[counts >= min_count], counts[counts >= min_count]


def merge_skip(
    posting_lists: Sequence[list[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge non-empty ascending lists, yielding (value, count) for values in at least `min_count` of them.

    If the minimum is too rare, nothing below the heap's `min_count`-th smallest value can qualify, so lists skip to it.
    """
    heap = [(values[0], i) for i, values in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap)[1])
        if len(popped) >= min_count:
            yield min_value, len(popped)
            skip_to = min_value + 1
        else:
            popped += [heappop(heap)[1] for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for i in popped:
            values = posting_lists[i]
            if values[-1] >= skip_to:
                heappush(heap, (values[bisect_left(values, skip_to)], i))
