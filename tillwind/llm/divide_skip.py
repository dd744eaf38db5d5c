"""T-occurrence search over one shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

Near-duplicates share most of their posting lists, so identical lists are stored once and weighted,
and each list is run-length encoded as ranges of consecutive documents.
"""

from bisect import bisect_right
from heapq import heapify, heappop, heappush

import numpy as np

from tillwind.llm import texts as arrays

# The paper's coefficient for the cost of merging a posting list versus probing it.
_MU = 0.0085
_PROBES_PER_STEP = 1 << 18


class InvertedIndex:
    """Maps each shingle to the documents in a shard that contain it.

    ``_edges`` stores each run's inclusive start at an even index and its exclusive end at the next.
    It concatenates all posting lists, with each list's values shifted by its id times ``_span``.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        doc_ids = arrays.offsets_to_run_ids(offsets)[order]
        starts = np.flatnonzero(arrays.run_starts(shingles))
        self._shingles = shingles[starts]

        signatures = np.add.reduceat(
            arrays.splitmix64(doc_ids.astype(np.uint64) + 1), starts
        )
        _, unique_idx, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(starts, append=len(shingles))[unique_idx]
        self._span = len(offsets)
        postings = doc_ids[arrays.concat_ranges(starts[unique_idx], self._lengths)]
        postings += np.repeat(np.arange(len(unique_idx)) * self._span, self._lengths)
        is_run_start = arrays.run_starts(postings - np.arange(len(postings)))
        self._edges = np.column_stack(
            [postings[is_run_start], postings[np.roll(is_run_start, -1)] + 1]
        ).ravel()
        self._bounds = np.searchsorted(
            self._edges, np.arange(len(unique_idx) + 1) * self._span
        )
        self._documents = memoryview(self._edges % self._span)

    def search(
        self, query: np.ndarray, min_overlap: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of documents before ``stop`` with ``min_overlap`` or more query shingles."""
        positions = np.searchsorted(self._shingles, query)
        positions = positions[self._shingles.take(positions, mode="clip") == query]
        if len(positions) < min_overlap or not stop:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids, weights = np.unique(self._list_of[positions], return_counts=True)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]

        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_MU * np.log2(self._lengths[list_ids[0]]) + 1),
        )
        num_long = int(np.searchsorted(np.cumsum(weights), max_long_weight, "right"))
        unprobed_weight = int(weights[:num_long].sum())
        counts = self._merge_skip(
            list_ids[num_long:], weights[num_long:], min_overlap - unprobed_weight, stop
        )
        candidates = np.flatnonzero(counts)
        counts = counts[candidates]

        while num_long and len(candidates):
            batch = slice(
                max(num_long - 1 - _PROBES_PER_STEP // len(candidates), 0), num_long
            )
            probes = list_ids[batch, None] * self._span + candidates
            counts += weights[batch] @ (
                np.searchsorted(self._edges, probes, "right") & 1
            )
            num_long = batch.start
            unprobed_weight = unprobed_weight - int(weights[batch].sum())
            can_qualify = counts + unprobed_weight >= min_overlap
            candidates = candidates[can_qualify]
            counts = counts[can_qualify]
        return candidates, counts

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int, stop: int
    ) -> np.ndarray:
        """Return the weighted count of each document before ``stop``, or 0 if below ``threshold``.

        Posting lists are popped until their total weight could reach the threshold. No earlier
        document can qualify, so they all skip to the last popped document by binary search.
        """
        doc_ids = self._documents
        counts = np.zeros(stop, np.int64)
        extents = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [
            (doc_ids[pos], pos, end, w)
            for (pos, end), w in zip(extents, weights.tolist())
        ]
        heapify(heap)
        active_weight = 0
        while heap and (doc_id := heap[0][0]) < stop:
            popped, upper_bound = [], active_weight
            while heap and (upper_bound < threshold or heap[0][0] == doc_id):
                doc_id, pos, end, weight = heappop(heap)
                popped.append((pos, end, weight))
                if not pos & 1:
                    upper_bound += weight
            for pos, end, weight in popped:
                next_pos = bisect_right(doc_ids, doc_id, pos, end)
                active_weight += weight * ((next_pos & 1) - (pos & 1))
                if next_pos < end:
                    heappush(heap, (doc_ids[next_pos], next_pos, end, weight))
            if active_weight >= threshold:
                counts[doc_id : heap[0][0]] = active_weight
        return counts
