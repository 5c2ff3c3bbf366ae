"""T-occurrence search within one block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set that meets the similarity threshold appears in at least T of the query's inverted lists. The lists
are split into long and short ones. The short lists are merged with a heap, skipping sets that can't occur
often enough, and each remaining candidate is then looked up in the long lists by binary search.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's merge/probe cost trade-off: the long lists may weigh up to T / (mu * log2(longest) + 1).
_MU = 0.0085

# Sets whose sizes are within this factor are searched together, using the T of the smallest set.
_SIZE_BAND = 1.02


class InvertedLists:
    """Inverted index of the ``searchable`` sets. All sets must be non-empty and sorted by ascending size.

    Shingles that occur in exactly the same sets share one posting list, weighted by the number of shingles.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], searchable: np.ndarray, min_percent: int
    ):
        self.count = len(sets)
        self.min_percent = min_percent
        self.sizes = np.array([len(shingles) for shingles in sets])
        set_ids = np.repeat(np.arange(self.count), self.sizes)
        shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        set_hashes = (
            np.random.default_rng(0).integers(1, 2**64, self.count, np.uint64)
            * searchable
        )
        signatures = np.zeros(shingle_ids.max() + 1, np.uint64)
        np.add.at(signatures, shingle_ids, set_hashes[set_ids])
        shingle_to_list = np.unique(signatures, return_inverse=True)[1]

        entries, weights = np.unique(
            shingle_to_list[shingle_ids] * self.count + set_ids, return_counts=True
        )
        list_ids, member_ids = np.divmod(entries, self.count)
        # Store all posting lists in one sorted array, encoded as list id * number of sets + set id.
        self.postings = entries[searchable[member_ids]]
        self.members = (self.postings % self.count).tolist()
        other_counts = (
            np.bincount(list_ids, searchable[member_ids])[list_ids]
            - searchable[member_ids]
        )
        shared_indices = np.flatnonzero(other_counts)
        order = shared_indices[
            np.lexsort((-other_counts[shared_indices], member_ids[shared_indices]))
        ]
        self.lists = list_ids[order] * self.count
        self.weights = weights[order]
        self.first_list = np.searchsorted(member_ids[order], np.arange(self.count + 1))

    def search(
        self, query_id: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set id, overlap)`` for the searchable sets in ``candidate_mask`` similar to set ``query_id``."""
        query_slice = slice(self.first_list[query_id], self.first_list[query_id + 1])
        lists = self.lists[query_slice]
        weights = self.weights[query_slice]
        size = self.sizes[query_id]
        min_overlaps = -(
            -self.min_percent * (size + self.sizes) // (100 + self.min_percent)
        )
        candidates = np.flatnonzero(
            candidate_mask & (min_overlaps <= np.minimum(self.sizes, weights.sum()))
        )
        cumulative_weights = np.cumsum(weights)
        while len(candidates):
            band_end = np.searchsorted(
                self.sizes[candidates], self.sizes[candidates[0]] * _SIZE_BAND, "right"
            )
            low = candidates[0]
            high = candidates[band_end - 1] + 1
            candidates = candidates[band_end:]
            starts = self.postings.searchsorted(lists + low)
            ends = self.postings.searchsorted(lists + high)
            threshold = int(min_overlaps[low])
            max_long_weight = min(
                threshold - 1,
                threshold / (_MU * math.log2(1 + (ends - starts).max()) + 1),
            )
            split = cumulative_weights.searchsorted(max_long_weight, "right")

            short_lists = zip(
                starts[split:].tolist(), ends[split:].tolist(), weights[split:].tolist()
            )
            merged = merge_skip(
                self.members, short_lists, threshold - int(weights[:split].sum())
            )
            if matches := [
                (member, weight) for member, weight in merged if candidate_mask[member]
            ]:
                members, overlaps = np.array(matches).T
                probes = lists[:split, None] + members
                positions = np.minimum(
                    self.postings.searchsorted(probes), len(self.postings) - 1
                )
                overlaps = overlaps + weights[:split] @ (
                    self.postings[positions] == probes
                )
                is_similar = overlaps >= min_overlaps[members]
                yield from zip(
                    members[is_similar].tolist(), overlaps[is_similar].tolist()
                )


def merge_skip(
    values: Sequence[int], lists: Iterator[tuple[int, int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, total weight)`` for each value whose lists have a total weight of at least ``threshold``.

    Each list is a ``(start, end, weight)`` tuple that refers to a sorted slice of ``values``.
    """
    heap = [
        (values[start], start, end, weight)
        for start, end, weight in lists
        if start < end
    ]
    heapify(heap)
    while heap:
        popped, total_weight = [], 0
        while heap and (total_weight < threshold or heap[0][0] == popped[-1][0]):
            popped.append(heappop(heap))
            total_weight += popped[-1][3]
        if total_weight < threshold:
            return
        # No smaller value can reach the threshold, so all popped lists can skip ahead to this one.
        target = popped[-1][0]
        if popped[0][0] == target:
            yield target, total_weight
            target += 1
        for _, position, end, weight in popped:
            if (position := bisect_left(values, target, position, end)) < end:
                heappush(heap, (values[position], position, end, weight))
