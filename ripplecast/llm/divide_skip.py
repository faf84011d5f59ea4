"""T-occurrence search: find the records that appear in at least T of a query's inverted lists.

Implements DivideSkip (Li, Lu and Lu, 2008) with one addition: identical lists are deduplicated and
weighted by their count, which reduces the hundreds of lists shared by near-duplicates to a few.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from ripplecast.llm.arrays import (
    distinct_by_row,
    mix,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)

# Cost of one binary search step relative to merging. It is low because probes are vectorized.
_PROBE_COST = 0.002
_EMPTY_ARRAY = np.empty(0, np.int64)


class InvertedLists:
    """Inverted index over a few hundred records, each belonging to side 0 or 1."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sides: np.ndarray):
        self._records = len(sides)
        order = np.argsort(tokens)
        run_offsets = find_run_offsets(tokens[order])
        record_ids = offsets_to_row_indices(offsets)[order]
        _, list_id_by_token, self._weights = np.unique(
            row_sums(mix(record_ids), run_offsets),
            return_inverse=True,
            return_counts=True,
        )
        list_ids = np.repeat(list_id_by_token, np.diff(run_offsets))
        self._lists, _, self._bounds = distinct_by_row(
            record_ids, list_ids, self._records
        )
        record_ids = offsets_to_row_indices(self._bounds)
        # Store all lists in one array, sorted by list, then side, then record.
        entries = np.sort(
            (2 * self._lists + sides[record_ids]) * self._records + record_ids
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def search(
        self, query_id: int, side: int, id_range: range, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the records that share at least ``threshold`` tokens with record ``query_id``.

        Searches within ``side`` and ``id_range``, and returns record ids with their exact overlaps.
        The short lists are merged with the threshold reduced by the weight of the long lists, and
        the resulting candidates are then looked up in the long lists.
        """
        list_ids = self._lists[self._bounds[query_id] : self._bounds[query_id + 1]]
        bases = (2 * list_ids + side) * self._records
        starts = self._entries.searchsorted(bases + id_range.start)
        ends = self._entries.searchsorted(bases + id_range.stop)
        longest_first = np.argsort(starts - ends)[: np.count_nonzero(ends > starts)]
        weights = self._weights[list_ids]
        if weights[longest_first].sum() < threshold:
            return _EMPTY_ARRAY, _EMPTY_ARRAY

        max_long_weight = threshold / (
            _PROBE_COST * math.log2((ends - starts).max() + 1) + 1
        )
        split_idx = (
            weights[longest_first].cumsum().searchsorted(max_long_weight, "right")
        )
        long_lists = longest_first[:split_idx]
        short_lists = longest_first[split_idx:]
        candidates = merge_skip(
            [
                (self._entries[starts[i] : ends[i]] - bases[i]).tolist()
                for i in short_lists
            ],
            weights[short_lists].tolist(),
            int(threshold - weights[long_lists].sum()),
        )
        record_ids, overlaps = np.array(list(candidates), np.int64).reshape(-1, 2).T
        probes = bases[long_lists, None] + record_ids
        is_in_list = self._entries[self._entries.searchsorted(probes)] == probes
        overlaps = overlaps + weights[long_lists] @ is_in_list
        return record_ids[overlaps >= threshold], overlaps[overlaps >= threshold]


def merge_skip(
    lists: Sequence[Sequence[int]], weights: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield (record id, weight) for each record whose total list weight reaches ``threshold``.

    The lists must be sorted and non-empty. When the smallest head misses the threshold, more lists
    are popped from the heap as long as their combined weight stays below it. All popped lists then
    skip to the next head by binary search.
    """
    heap = [(record_ids[0], list_idx, 0) for list_idx, record_ids in enumerate(lists)]
    heapify(heap)
    while heap:
        record_id, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == record_id:
            weight += weights[heap[0][1]]
            popped.append(heappop(heap))
        if weight >= threshold:
            yield record_id, weight
            target = record_id + 1
        else:
            while heap and weight + weights[heap[0][1]] < threshold:
                weight += weights[heap[0][1]]
                popped.append(heappop(heap))
            if not heap:
                return
            target = heap[0][0]
        for _, list_idx, position in popped:
            record_ids = lists[list_idx]
            position = bisect_left(record_ids, target, position)
            if position < len(record_ids):
                heappush(heap, (record_ids[position], list_idx, position))
