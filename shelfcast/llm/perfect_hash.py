"""Minimal perfect hashing of 128-bit digests using cascaded bit arrays (BBHash; Limasset et al., 2017).

Each level hashes the remaining keys into a bit array with two bits per key. Keys with no collision
are placed, and colliding keys move to the next level. A key's slot is the rank of its bit (the number
of set bits before it), so n keys map exactly to slots 0 to n - 1, using under four bits per key.
"""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def _bit_positions(digests: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    high, low = digests.view(np.uint64).T
    return (
        _mix_bits(_mix_bits(high + level * _GOLDEN % 2**64) ^ low) % n_bits
    ).astype(np.int64)


def _distinct_digests(digests: np.ndarray) -> np.ndarray:
    sorted_digests = digests[np.lexsort(digests.T)]
    return np.delete(
        sorted_digests,
        np.flatnonzero((sorted_digests[1:] == sorted_digests[:-1]).all(axis=1)),
        axis=0,
    )


class PerfectHash:
    """Maps each distinct row of an (n, 2) 64-bit array to a unique slot. ``digests`` holds the rows in slot order."""

    def __init__(self, digests: np.ndarray):
        unplaced = distinct = _distinct_digests(digests)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(unplaced):
            n_bits = 64 * (len(unplaced) // 32 + 1)
            positions = _bit_positions(unplaced, len(self._levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            words = np.packbits(collision_free, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    words,
                    len(distinct) - len(unplaced) + np.cumsum(popcounts) - popcounts,
                )
            )
            unplaced = unplaced[~collision_free[positions]]

        slots = self._unconfirmed_slots(distinct)
        if (
            slots.min(initial=0) < 0
            or (np.bincount(slots, minlength=len(distinct)) != 1).any()
        ):
            raise RuntimeError("Two digests were given the same slot.")
        self.digests = np.empty_like(distinct)
        self.digests[slots] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def _unconfirmed_slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (words, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _bit_positions(digests[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_placed = prefix_bits >> 63 == 1
            slots[pending[is_placed]] = (
                rank_offsets[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_placed]
            pending = pending[~is_placed]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or -1 if absent. Unknown keys can hash to any slot, so full digests are compared."""
        slots = self._unconfirmed_slots(digests)
        candidates = np.flatnonzero(slots >= 0)
        slots[
            candidates[
                (self.digests[slots[candidates]] != digests[candidates]).any(axis=1)
            ]
        ] = -1
        return slots
