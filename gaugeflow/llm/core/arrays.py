"""NumPy helpers for hashing and for ragged arrays stored as flat values with ``offsets``."""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix_hashes(left * GOLDEN_RATIO_64 + right, seed)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in about ``log2(width)`` passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:], seed)
        current_width += step
    return hashes


def window_hashes_128(
    hashes: np.ndarray, width: int, starts: np.ndarray
) -> list[np.ndarray]:
    """Return two independent 64-bit hashes for each window beginning at ``starts``."""
    return [window_hashes(hashes, width, seed)[starts] for seed in (1, 2)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` values that fits within one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each uint64 key to the index of one occurrence that represents all its duplicates.

    Uses a hash table instead of sorting. Keys overwritten in a collision are rehashed into a new
    table. The result is deterministic for a given input.
    """
    bits = len(keys).bit_length()
    keys = keys * GOLDEN_RATIO_64
    slots = (keys >> 64 - bits).view(np.int64)
    table = np.empty(2**bits, np.int32)
    table[slots] = np.arange(len(keys), dtype=np.int32)
    indices = table.take(slots).astype(np.int64)
    collided = np.flatnonzero(keys.take(indices) != keys)
    if len(collided):
        indices[collided] = collided.take(
            representative_indices(mix_hashes(keys.take(collided)))
        )
    return indices


def unordered_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending index order, and the inverse mapping."""
    representatives = representative_indices(keys)
    ranks = np.empty(len(keys), np.int64)
    unique_indices = np.flatnonzero(representatives == np.arange(len(keys)))
    ranks[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, ranks.take(representatives)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans per segment. Empty segments give 0; hashes wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def distinct_within(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[offsets] = True
    unique_indices = np.flatnonzero(is_run_start[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each segment. The result is sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(np.searchsorted(offsets, starts, side="right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def chunk_segments(offsets: np.ndarray, chunk_size: int) -> list[tuple[int, int]]:
    """Group whole segments into ranges of at most ``chunk_size`` values plus their last segment."""
    return list(pairwise(run_offsets(offsets[:-1] // chunk_size).tolist()))
