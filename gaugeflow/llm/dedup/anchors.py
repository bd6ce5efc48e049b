"""Split a corpus into excerpts so that all copies of a byte string share the same anchor.

Content-defined chunking places a boundary wherever the hash of four bytes is below a threshold. A
window's anchor is the longest fully contained chunk that does not exceed the frequency limit. The
contained chunks depend only on the window's bytes, so identical windows get the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.core.arrays import run_start_mask, run_offsets
from gaugeflow.llm.core.texts import Texts

_CHUNKS_PER_WINDOW = 16
_BOUNDARY_CONTEXT = 4

# Knuth's multiplier for hashing 32-bit words.
_BOUNDARY_MULTIPLIER = np.uint32(2654435761)

# A chunk's anchor priority packs, from high to low bits: length, hash prefix and inverted index.
_POSITION_MASK = np.uint64(2**32 - 1)
_NO_CLAIM = np.uint64(0)
_RULED_OUT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Excerpts:
    """Byte ranges, each covering consecutive windows that share an anchor or have no anchor."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    has_anchor: np.ndarray


class Chunks:
    """The content-defined chunks of a batch of texts, for windows of ``width`` bytes."""

    def __init__(self, texts: Texts, width: int):
        self.texts, self.width = texts, width
        avg_chunk_size = max(width // _CHUNKS_PER_WINDOW, 2)
        self.cuts = np.flatnonzero(
            texts.unaligned("<u4") * _BOUNDARY_MULTIPLIER < 2**32 // avg_chunk_size
        )
        self.names = texts.hashes(self.cuts[:-1], self.cuts[1:])

    def excerpts(self, frequencies: np.ndarray, max_frequency: int) -> Excerpts:
        """Return excerpts of candidate duplicate windows, given corpus-wide chunk frequencies.

        Windows containing a chunk that occurs only once cannot be duplicates and are excluded.
        """
        lengths = np.minimum(np.diff(self.cuts), 2**11).view(np.uint64)
        inverted_indices = _POSITION_MASK - np.arange(len(self.names), dtype=np.uint64)
        priorities = lengths << 52 | self.names >> 44 << 32 | inverted_indices
        priorities[frequencies > max_frequency] = _NO_CLAIM
        priorities[frequencies == 1] = _RULED_OUT

        breakpoints, max_priorities = self._best_claims(priorities)
        runs = run_offsets(max_priorities)
        max_priorities = max_priorities[runs[:-1]]
        candidates = np.flatnonzero(max_priorities != _RULED_OUT)
        max_priorities = max_priorities[candidates]
        starts = breakpoints[runs[candidates]]
        last_starts = breakpoints[runs[candidates + 1]] - 1
        has_anchor = max_priorities != _NO_CLAIM
        anchors = np.zeros(len(max_priorities), np.uint64)
        anchors[has_anchor] = self.names[~max_priorities[has_anchor] & _POSITION_MASK]
        return Excerpts(starts, last_starts + self.width, anchors, has_anchor)

    def _best_claims(self, priorities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets where a sliding window's chunks change, and each range's max priority."""
        offsets = self.texts.offsets
        max_cut_offset = self.width - _BOUNDARY_CONTEXT
        changes = [
            self.cuts + 1,
            self.cuts - max_cut_offset,
            offsets,
            offsets - self.width + 1,
        ]
        breakpoints = np.sort(np.clip(np.concatenate(changes), 0, offsets[-1]))
        breakpoints = breakpoints[run_start_mask(breakpoints)]
        starts = breakpoints[:-1]

        start_indices = np.searchsorted(self.cuts, starts)
        end_indices = (
            np.searchsorted(self.cuts, starts + max_cut_offset, side="right") - 1
        )
        bounds = np.clip(
            np.column_stack([start_indices, end_indices]).ravel(), 0, len(priorities)
        )
        max_priorities = np.maximum.reduceat(np.append(priorities, _NO_CLAIM), bounds)[
            ::2
        ]
        max_priorities[end_indices <= start_indices] = _NO_CLAIM
        text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
        max_priorities[starts + self.width > text_ends] = _RULED_OUT
        return breakpoints, max_priorities
