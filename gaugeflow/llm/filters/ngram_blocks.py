"""Rows of statistics keyed by 64-bit hash, losslessly compressed to about seven bytes each."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from gaugeflow.llm.core.arrays import (
    lengths_to_offsets,
    run_start_mask,
    unordered_distinct,
)
from gaugeflow.llm.core.shards import QUICK_ZSTD_LEVEL, compress, decompress
from gaugeflow.llm.core.texts import Texts

# Maximum linear probing steps from the start of a slot before falling back to binary search.
_SLOT_STEPS = 4


@dataclass(frozen=True)
class Block:
    """A lookup table of ascending hashes, where ``names[i]`` maps to ``figures[codes[i]]``."""

    names: np.ndarray
    codes: np.ndarray
    figures: np.ndarray

    @staticmethod
    def pack(
        hashes: np.ndarray, stats: np.ndarray, codes: np.ndarray | slice = np.s_[:]
    ) -> bytes:
        """Serialize a block, delta-encoding the ascending hashes and dictionary-encoding the rows.

        If ``codes`` is omitted, ``stats`` must have one row per hash.
        """
        stats, row_codes = _distinct_rows(stats)
        deltas = np.diff(hashes, prepend=np.uint64(0))
        fields = {
            "low": deltas.astype(np.uint32).tobytes(),
            "high": _to_byte_planes(deltas >> 32),
            "codes": _to_byte_planes(row_codes[codes]),
            "figures": stats.tobytes(),
            "row_type": f"({stats.shape[1]},){stats.dtype.str}",
        }
        return compress(pa.RecordBatch.from_pylist([fields]), QUICK_ZSTD_LEVEL)

    @classmethod
    def unpack(cls, body: pa.BinaryScalar) -> "Block":
        """Deserialize a block written by ``pack``."""
        low, high, codes, stats, row_type = (
            column[0] for column in decompress(body).columns
        )
        deltas = np.left_shift(_from_byte_planes(high), 32, dtype=np.uint64)
        deltas |= np.frombuffer(low.as_buffer(), np.uint32)
        stats = np.frombuffer(stats.as_buffer(), row_type.as_py())
        return cls(np.cumsum(deltas, out=deltas), _from_byte_planes(codes), stats)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not in the block."""
        keys = self.names
        clipped = hashes.clip(self.names[0], self.names[-1])
        indices = self._slot_starts.take(self._slots(clipped)).astype(np.int64)
        pending = np.flatnonzero(keys.take(indices) < clipped)
        for _ in range(_SLOT_STEPS):
            indices[pending] = next_idx = indices.take(pending) + 1
            pending = pending.compress(keys.take(next_idx) < clipped.take(pending))
        indices[pending] = np.searchsorted(keys, clipped.take(pending))
        return (indices + 1) * (keys.take(indices) == hashes) - 1

    @cached_property
    def _slot_starts(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self._slots(self.names))).astype(np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to equal-width slots. Hashes are uniform, so each slot holds about one."""
        span = int(self.names[-1] - self.names[0])
        shift = (span // (len(self.names) + 1)).bit_length()
        return (hashes - self.names[0] >> shift).view(np.int64)


def look_up(
    block: Block | None, hashes: np.ndarray, columns: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of the selected statistics columns, and each hash's row index.

    Unknown hashes map to row 0, which is all zeros.
    """
    zero_row = np.zeros((1, len(columns)), np.float32)
    if block is None:
        return zero_row, np.zeros(len(hashes), np.int32)
    rows, row_codes = _distinct_rows(
        np.concatenate([zero_row, block.figures.take(columns, axis=1)])
    )
    indices = block.find(hashes)
    return rows, row_codes[1:].take(block.codes.take(indices)) * (indices >= 0)


def argsort_high_bits(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes by their high bits, packing the original indices into the low bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    return order.view(np.int64)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``hashes``, several times faster than ``argsort``."""
    order = argsort_high_bits(hashes)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in hash order, and the inverse indices (dense ranks)."""
    order = argsort_hashes(hashes)
    is_run_start = run_start_mask(hashes.take(order))
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    return order.compress(is_run_start), inverse


def distinct_low_cardinality(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate like ``distinct``, but faster when most hashes are duplicates."""
    unique_idx, inverse = unordered_distinct(hashes)
    order, ranks = distinct(hashes.take(unique_idx))
    return unique_idx.take(order), ranks.take(inverse)


def _distinct_rows(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``stats``, returning the distinct rows and each input row's code."""
    row_bytes = stats.shape[1] * stats.itemsize
    rows = Texts(stats.ravel().view(np.uint8), np.arange(len(stats) + 1) * row_bytes)
    encoded = rows.to_arrow().dictionary_encode()
    unique_rows = Texts.from_arrow(encoded.dictionary).data.view(stats.dtype)
    return unique_rows.reshape(-1, stats.shape[1]), encoded.indices.to_numpy()


def _to_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split values into the byte planes in use, highest first, so the high bytes compress well."""
    shifts = range(0, int(values.max(initial=1)).bit_length(), 8)
    return [(values >> shift).astype(np.uint8).tobytes() for shift in reversed(shifts)]


def _from_byte_planes(planes: pa.ListScalar) -> np.ndarray:
    high_plane, *lower_planes = (
        np.frombuffer(plane.as_buffer(), np.uint8) for plane in planes
    )
    values = high_plane.astype(np.uint32)
    for plane in lower_planes:
        values <<= 8
        values |= plane
    return values
