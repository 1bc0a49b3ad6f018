"""T-occurrence search within one tile of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set can be similar to a query only if it occurs in at least T of the posting lists of the query's
shingles. The short lists are merged with a heap to generate candidates, and only candidates with
enough occurrences are looked up in the long lists by binary search.

Texts generated from the same template share most of their posting lists, so those lists are long however
they are divided. Sets are therefore prefiltered with a bitmap sketch (Sandes, Teodoro and Melo, 2020) in
which each shingle flips one bit. The Hamming distance between two sketches is at most the size of the
sets' symmetric difference, so the filter has no false negatives.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

from shelfcast.llm.batches import run_start_mask

# Approximate cost of one heap step, measured in vectorised binary search probes.
_HEAP_STEP_COST = 16

# Approximate number of long-list probes between passes that prune candidates unable to reach the required overlap.
_PROBE_BATCH_SIZE = 4096


def merge_skip(
    lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value that occurs in at least ``min_count`` of the sorted lists."""
    heap = [(values[0], list_id) for list_id, values in enumerate(lists) if values]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap)[1])
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # Values below the min_count-th smallest list head occur in too few lists, so skip ahead to that head.
            popped += [heappop(heap)[1] for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for list_id in popped:
            values = lists[list_id]
            if (position := bisect_left(values, target)) < len(values):
                heappush(heap, (values[position], list_id))


class InvertedIndex:
    """Maps each shingle to its posting list: the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.n_sets = len(sets)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        is_first = run_start_mask(shingles[order])
        self.shingles = shingles[order[is_first]]
        self.bounds = np.append(np.flatnonzero(is_first), len(order))
        self.members = np.repeat(
            np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
        )[order]
        # Encode all posting lists in one sorted array, so a single binary search can probe any (list, set) pair.
        self.entries = (np.cumsum(is_first) - 1) * len(sets) + self.members

    def divide_skip(
        self, query: np.ndarray, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> dict[int, int]:
        """Return ``{set index: overlap with query}`` for the sets in ``candidate_mask`` that meet ``min_overlaps``."""
        list_ids = np.searchsorted(self.shingles, query)
        list_ids = list_ids[self.shingles.take(list_ids, mode="clip") == query]
        lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        if (max_misses := len(list_ids) - int(min_overlaps[candidate_mask].min())) < 0:
            return {}

        # A match must occur in one of the max_misses + 1 shortest lists. Merge more if that is cheaper than probing them.
        list_ids = list_ids[np.argsort(lengths)]
        n_processed = max(
            max_misses + 1,
            np.count_nonzero(
                lengths * _HEAP_STEP_COST < np.count_nonzero(candidate_mask)
            ),
        )
        short_lists = (
            self.members[self.bounds[i] : self.bounds[i + 1]]
            for i in list_ids[:n_processed].tolist()
        )
        merged = merge_skip(
            [members[candidate_mask[members]].tolist() for members in short_lists],
            n_processed - max_misses,
        )
        candidates, overlaps = np.array(list(merged), int).reshape(-1, 2).T

        # Lists that contain every set do not need to be probed.
        n_selective = np.count_nonzero(lengths < self.n_sets)
        while True:
            can_match = (
                overlaps + len(list_ids) - n_processed >= min_overlaps[candidates]
            )
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
            if n_processed >= n_selective or not len(candidates):
                return dict(
                    zip(
                        candidates.tolist(),
                        (overlaps + len(list_ids) - n_processed).tolist(),
                        strict=True,
                    )
                )
            probes = (
                list_ids[
                    n_processed : min(
                        n_processed + _PROBE_BATCH_SIZE // len(candidates) + 1,
                        n_selective,
                    ),
                    None,
                ]
                * self.n_sets
                + candidates
            )
            overlaps += (
                self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
                == probes
            ).sum(axis=0)
            n_processed += len(probes)


class SetIndex:
    """A set similarity index. Posting lists are built lazily, when a query first passes the sketch filter."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.n_bits = 64 << (int(self.sizes.mean()) // 64).bit_length()
        self.sketches = np.column_stack([self._sketch(shingles) for shingles in sets])

    def _sketch(self, shingles: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.bincount(shingles & (self.n_bits - 1), minlength=self.n_bits) & 1
        ).view(np.uint64)

    @cached_property
    def lists(self) -> InvertedIndex:
        return InvertedIndex(self.sets)

    def similar_to(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray | bool = True
    ) -> dict[int, int]:
        """Return ``{set index: overlap}`` for sets whose Jaccard similarity to ``query`` is at least ``threshold``."""
        numerator, denominator = threshold.as_integer_ratio()
        size_sums = self.sizes + len(query)
        min_overlaps = (numerator * size_sums + numerator + denominator - 1) // (
            numerator + denominator
        )
        hamming_distances = np.bitwise_count(
            self.sketches ^ self._sketch(query)[:, None]
        ).sum(axis=0, dtype=np.int32)
        candidate_mask = mask & (
            np.maximum(hamming_distances, np.abs(self.sizes - len(query)))
            <= size_sums - 2 * min_overlaps
        )
        return (
            self.lists.divide_skip(query, min_overlaps, candidate_mask)
            if candidate_mask.any()
            else {}
        )


def link_groups(
    sets: Sequence[np.ndarray],
    groups: Sequence[int],
    n_queries: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield ``(group, root)`` edges that connect all groups linked by a similar pair involving a query.

    The first ``n_queries`` sets are the queries; sets in the same group are already known to be connected.
    Each traversal is a flood fill rooted at a query's group. Visited sets are excluded from later searches,
    so a tile full of near-duplicates needs one search rather than one per pair.
    """
    members = defaultdict(list)
    for set_id, group in enumerate(groups):
        members[group].append(set_id)
    unvisited = np.ones(len(sets), bool)
    index = indexed_ids = None

    for root in dict.fromkeys(groups[:n_queries]):
        pending = members.pop(root, [])
        unvisited[pending] = False
        while pending and (n_unvisited := np.count_nonzero(unvisited)):
            set_id = pending.pop()
            if set_id >= n_queries and not unvisited[:n_queries].any():
                continue
            if index is None or 2 * n_unvisited <= len(indexed_ids):
                indexed_ids = np.flatnonzero(unvisited)
                index = SetIndex([sets[i] for i in indexed_ids])
            for match_id in indexed_ids[
                list(index.similar_to(sets[set_id], threshold, unvisited[indexed_ids]))
            ]:
                if unvisited[match_id]:
                    newly_visited = members.pop(groups[match_id])
                    unvisited[newly_visited] = False
                    pending += newly_visited
                    yield groups[match_id], root
