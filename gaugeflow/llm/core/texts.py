"""Store a batch of texts in one contiguous byte array for vectorised processing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import (
    GOLDEN_RATIO_64,
    chunk_segments,
    mix_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# NumPy temporaries are tens of times larger than the text; this keeps them near CPU cache size.
WORKING_BYTES = 2**20

SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a batch. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column. Nulls become empty texts."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted, non-empty byte ranges by the text that contains them."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        last_indices = np.flatnonzero(mask & ~continues_run[1:])
        return self.spans(starts, last_indices + 1)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs((self.data != ord(" ")) & ~self.between("\t", "\r"))

    def between(self, lower: str, upper: str) -> np.ndarray:
        """Return a mask of the bytes within an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)

    def ascii_lower(self) -> "Texts":
        """Return a copy with ASCII letters converted to lowercase."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.offsets)

    def unaligned(self, dtype: str) -> np.ndarray:
        """Read an unaligned integer at every byte offset, zero-padding past the end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), dtype, padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each non-empty range."""
        blocks = self.unaligned("<u8")
        lengths = ends - starts
        hashes = mix_hashes(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        multi_block = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[multi_block] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail = blocks[np.repeat(starts[multi_block], tail_counts) + byte_offsets]
        tail &= _LOW_BYTES[
            np.minimum(np.repeat(lengths[multi_block], tail_counts) - byte_offsets, 8)
        ]
        tail = mix_hashes(tail + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[multi_block] += np.add.reduceat(
            tail, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes + lengths.view(np.uint64)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        slices = [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return Texts(
            np.concatenate([self.data[:0], *slices]), lengths_to_offsets(ends - starts)
        )

    def without(self, spans: Spans) -> "Texts":
        """Return the texts with ``spans`` removed. The spans must not overlap."""
        remaining = self.excerpts(
            np.append(0, spans.ends), np.append(spans.starts, len(self.data))
        )
        return Texts(
            remaining.data,
            self.offsets - lengths_to_offsets(spans.ends - spans.starts)[spans.offsets],
        )

    def span_column(self, spans: Spans) -> pa.Array:
        """Convert ``spans`` to a ``SPANS_TYPE`` column with byte offsets relative to each text."""
        text_starts = self.offsets[segment_ids(spans.offsets)]
        fields = [spans.starts - text_starts, spans.ends - text_starts]
        values = pa.StructArray.from_arrays(fields, ["start", "end"])
        return pa.ListArray.from_arrays(spans.offsets.astype(np.int32), values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size: int = WORKING_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of string data."""
    for batch in batches:
        string_columns = [
            column
            for column in batch.columns
            if column.type in ("string", "large_string")
        ]
        lengths = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in string_columns
        )
        for start, end in chunk_segments(lengths_to_offsets(lengths), size):
            yield batch.slice(start, end - start)


def text_score(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Apply ``score_fn`` to ``text`` in size-limited batches and return a double column."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(score_fn(batch["text"]) for batch in batches)])
        )

    return score_texts(F.make_valid_utf8(F.col("text").cast("string")))
