"""Recompression (Jez, 2015): a parse in which equal substrings get the same interior symbols.

Rounds alternate between run compression and pair compression. The first replaces each run of a
symbol with a new symbol. The second partitions symbols into left and right sets and replaces each
adjacent left-right pair. A new symbol is a hash of what it replaces, and one hash bit determines
its side. All tasks therefore produce the same symbols without a shared dictionary.
"""

from itertools import count

import numpy as np

from gaugeflow.llm.core.arrays import combine_hashes, mix_hashes, run_start_mask


def symbol_offsets(word_hashes: np.ndarray, rounds: int) -> np.ndarray:
    """Return symbol offsets after ``rounds`` rounds. Symbols grow by a third every two rounds."""
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    for level in range(rounds if len(word_hashes) else 0):
        symbols, is_start, *_ = _run_merge_round(symbols, level)
        offsets = offsets[np.append(is_start, True)]
    return offsets


def interior_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash each window's highest-level interior symbols that span at least two thirds of it.

    Only the symbols at either end of a window can merge with symbols outside it. Each round drops
    those that might, so the rest depend only on the window's words. Equal windows therefore get
    equal hashes regardless of position, and neighbouring windows often share a hash.
    """
    hashes = np.empty(len(starts), np.uint64)
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    windows = np.arange(len(starts))
    first = starts
    last = starts + width - 1
    for level in count():
        if len(windows) == 0:
            return hashes
        merged, is_start, can_merge_left, can_merge_right = _run_merge_round(
            symbols, level
        )
        parent = np.cumsum(is_start) - 1
        offsets = offsets[np.append(is_start, True)]
        next_first = (parent + can_merge_left)[first]
        next_last = (parent - can_merge_right)[last]
        active = 3 * (offsets[next_last + 1] - offsets[next_first]) >= 2 * width

        finished = np.flatnonzero(~active)
        first = first[finished]
        last = last[finished]
        prefix_sums = np.cumsum(symbols)
        hashes[windows[finished]] = combine_hashes(
            symbols[first], prefix_sums[last] - prefix_sums[first]
        )
        symbols, active = merged, np.flatnonzero(active)
        windows = windows[active]
        first = next_first[active]
        last = next_last[active]


def _run_merge_round(symbols: np.ndarray, level: int) -> tuple:
    return _merge_pairs(symbols, level) if level % 2 else _merge_runs(symbols, level)


def _merge_runs(
    symbols: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray, bool, bool]:
    """Merge each run of equal symbols into one symbol.

    Returns the new symbols, a mask of the input symbols that start them, and flags for merging
    left and right. Both flags are always true because any run may extend in either direction.
    """
    is_start = run_start_mask(symbols)
    run_starts = np.flatnonzero(is_start)
    merged = symbols[run_starts]
    lengths = np.diff(run_starts, append=len(symbols))
    runs = np.flatnonzero(lengths > 1)
    merged[runs] = combine_hashes(merged[runs], lengths[runs].view(np.uint64), level)
    return merged, is_start, True, True


def _merge_pairs(symbols: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    """Merge each adjacent left-right pair into one symbol.

    Returns the new symbols, a mask of the input symbols that start them, and masks of the input
    symbols that can merge to the left and to the right.
    """
    is_left = mix_hashes(symbols, level) >= 2**63
    is_start = np.append(True, ~is_left[:-1] | is_left[1:])
    right_indices = np.flatnonzero(~is_start)
    merged = symbols.copy()
    merged[right_indices - 1] = combine_hashes(
        symbols[right_indices - 1], symbols[right_indices], level
    )
    return merged[np.flatnonzero(is_start)], is_start, ~is_left, is_left
