"""Batched SuperMinHash signatures (Ertl, 2017) and their LSH band keys."""

import numpy as np

from gaugeflow.llm.core.arrays import combine_hashes, mix_hashes, segment_ids

# A signature value stores the rank in its top 16 bits and a random fraction in the rest.
_FRACTION_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set, one row per set.

    The probability that two sets agree in a slot equals their Jaccard similarity.

    Each element generates its own permutation of the slots and a candidate value,
    ``rank + fraction``, for the slot at each rank. Each slot keeps its minimum candidate. An
    element that ranks one slot early must rank the others late, which gives lower variance than
    independent hashes. Permutations advance one rank at a time, and a set exits early once all its
    slots are filled, since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    set_ids, permutations = segment_ids(offsets), None
    for rank in range(size):
        if len(elements) == 0:
            break
        hashes = mix_hashes(elements, rank)
        swap_indices = rank + ((hashes >> 32) * np.uint64(size - rank) >> 32).view(
            np.int64
        )
        slots = (
            swap_indices
            if permutations is None
            else permutations.take(rank, swap_indices)
        )
        candidates = np.uint64(rank << _FRACTION_BITS) | mix_hashes(hashes) >> (
            64 - _FRACTION_BITS
        )
        np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)

        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if permutations is None:
            # Allocate lazily: large sets finish after one rank and never need a permutation.
            permutations = _SlotPermutations(len(elements), size)
            permutations.take(rank, swap_indices[is_active])
        else:
            permutations.keep(is_active)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, using a different seed per band."""
    keys = mix_hashes(np.arange(num_bands, dtype=np.uint64))
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = combine_hashes(keys, band_row)
    return keys


class _SlotPermutations:
    """Incremental Fisher-Yates shuffles of the slots, one per active element."""

    def __init__(self, count: int, size: int):
        self.slots = np.tile(np.arange(size, dtype=np.min_scalar_type(size)), count)
        self.origins = np.arange(count) * size

    def take(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        selected_slots = self.slots[self.origins + swap_indices]
        self.slots[self.origins + swap_indices] = self.slots[self.origins + rank]
        return selected_slots

    def keep(self, mask: np.ndarray) -> None:
        self.origins = self.origins[mask]
