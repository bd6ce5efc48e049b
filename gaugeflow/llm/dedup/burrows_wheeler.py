"""Find equal substrings in a block of bytes using its Burrows-Wheeler transform (BWT).

The block is treated as cyclic, so it needs no sentinel and may contain any byte value.
"""

import numpy as np

from gaugeflow.llm.core.arrays import (
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
)


def substring_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, shared by positions whose next ``length`` bytes are equal."""
    suffixes = suffix_array(data, length)
    lcp = lcp_array(data[suffixes - 1], length)
    classes = np.empty(len(data), np.int64)
    classes[suffixes] = np.cumsum(lcp < length)
    return classes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort positions by at least their next ``depth`` bytes, using generalised prefix doubling."""
    ranks, sorted_depth = data.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 8)
        keys = ranks.copy()
        for part in range(1, 63 // bits):
            keys <<= bits
            keys |= np.roll(ranks, -part * sorted_depth)
        suffixes = np.argsort(keys)
        sorted_depth *= 63 // bits
        if sorted_depth >= depth:
            return suffixes
        ranks[suffixes] = np.cumsum(run_start_mask(keys[suffixes]))


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes that
    share a prefix form an interval. Level ``n`` extends the intervals of length-``n`` prefixes
    backwards by every byte that precedes them. An interval with a previously unseen end marks an
    LCP of exactly ``n`` at that boundary, and only those intervals advance to the next level.
    Lengths are capped at ``limit``, so a long repeat costs no more per byte than a short one.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    runs = run_offsets(bwt)
    run_ids = segment_ids(runs)
    run_bytes = bwt[runs[:-1]]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size - 1])
    for level in range(limit):
        if len(lows) == 0:
            break
        # Split each interval at BWT run boundaries, then group the segments by byte.
        first_runs = run_ids[lows]
        counts = run_ids[highs] - first_runs + 1
        parents = np.repeat(np.arange(len(lows)), counts)
        segments = concat_ranges(first_runs, counts)
        preceding_bytes = run_bytes[segments]
        order = np.argsort(preceding_bytes, kind="stable")
        child_offsets = run_offsets(parents[order], preceding_bytes[order])
        first_segments = order[child_offsets[:-1]]
        last_segments = order[child_offsets[1:] - 1]

        highs = lf_mapping[
            np.minimum(
                runs[segments[last_segments] + 1] - 1, highs[parents[last_segments]]
            )
        ]
        unvisited = np.flatnonzero(lcp[highs + 1] == limit)
        first_segments = first_segments[unvisited]
        highs = highs[unvisited]
        lows = lf_mapping[
            np.maximum(runs[segments[first_segments]], lows[parents[first_segments]])
        ]
        lcp[highs + 1] = level
    return lcp[:-1]
