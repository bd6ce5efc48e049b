"""Remove passages that already appear in an earlier document, using recompression.

The corpus shards exchange data in three rounds, each covering only the unresolved windows:

1. Hash together the windows that start within one high-level symbol. If a smaller id has the same
   hash, they are all duplicates. This cheaply resolves the interior of every long duplicate.
2. Hash each window by its highest-level interior symbols. A unique hash rules out a duplicate.
3. Hash the few remaining windows, at the edges of duplicates, in full and find the smallest id.

Hashes that confirm a duplicate have 128 bits, of which ``KeyedReducer`` compares at least 96.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.core.arrays import (
    merge_spans,
    segment_ids,
    run_offsets,
    segment_sums,
    window_hashes_128,
    window_starts,
)
from gaugeflow.llm.core.shards import (
    MESSAGE_FIELDS,
    SHARD_BYTES,
    Shards,
    KeyedReducer,
    encode_positions,
    decode_positions,
)
from gaugeflow.llm.core.texts import SPANS_TYPE, Texts
from gaugeflow.llm.dedup.recompression import interior_hashes, symbol_offsets

# After this many rounds a symbol spans about ten words.
_STRETCH_ROUNDS = 16

_RESULT_FIELDS = (
    f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Returns, for every row of ``docs``: ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and the ``removed`` byte spans of the original. Words are split on ASCII
    whitespace and compared without normalisation. Whitespace after a removed word is also removed.
    Windows are matched against the original input, so the first occurrence is always kept.

    Null texts are treated and returned as empty. Rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError(f"A window needs at least one word, not {window_words}.")
    shards = Shards.of(docs, shard_bytes)
    n_buckets = shards.bucket_count()
    interior_counter = KeyedReducer(n_buckets, np.add, "u1")
    min_id_reducer = KeyedReducer(n_buckets, np.minimum, "<i8", wide=True)

    def hash_window_groups(shard: int, rows: pa.RecordBatch) -> pa.Table:
        windows = _WordWindows(rows, window_words)
        starts, offsets, hashes = windows.stretches()
        return min_id_reducer.ask(shard, hashes, windows.ids(starts[offsets[:-1]]))

    def count_interiors(
        shard: int, rows: pa.RecordBatch, messages: pa.Table
    ) -> pa.Table:
        windows = _WordWindows(rows, window_words)
        starts, offsets, hashes = windows.stretches()
        is_first = min_id_reducer.read(hashes, messages) == windows.ids(
            starts[offsets[:-1]]
        )
        unresolved = starts[np.repeat(is_first, np.diff(offsets))]
        requests = interior_counter.ask(shard, windows.interiors(unresolved), 1)
        return pa.concat_tables([requests, encode_positions(shard, unresolved)])

    def hash_candidates(
        shard: int, rows: pa.RecordBatch, messages: pa.Table
    ) -> pa.Table:
        windows, (unresolved,) = _WordWindows(rows, window_words), decode_positions(
            messages
        )
        candidates = unresolved[
            interior_counter.read(windows.interiors(unresolved), messages) > 1
        ]
        duplicates = np.setdiff1d(windows.starts(), unresolved, assume_unique=True)
        requests = min_id_reducer.ask(
            shard, windows.names(candidates), windows.ids(candidates)
        )
        return pa.concat_tables(
            [requests, encode_positions(shard, duplicates, candidates)]
        )

    def remove_duplicates(_: int, rows: pa.RecordBatch, messages: pa.Table) -> pa.Table:
        windows, (duplicates, candidates) = _WordWindows(
            rows, window_words
        ), decode_positions(messages)
        is_duplicate = min_id_reducer.read(
            windows.names(candidates), messages
        ) < windows.ids(candidates)
        return windows.without(np.append(duplicates, candidates[is_duplicate]))

    messages = min_id_reducer.settle(shards.map(hash_window_groups, MESSAGE_FIELDS))
    messages = interior_counter.settle(
        shards.meet(messages, count_interiors, MESSAGE_FIELDS)
    )
    messages = min_id_reducer.settle(
        shards.meet(messages, hash_candidates, MESSAGE_FIELDS)
    )
    return shards.meet(messages, remove_duplicates, _RESULT_FIELDS)


class _WordWindows:
    """Sliding word windows over one shard, each identified by the index of its first word."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        self.doc_ids, self.width = rows["doc_id"], width
        self.texts = Texts.from_arrow(rows["text"])
        self.words = self.texts.words()
        self.hashes = self.texts.hashes(self.words.starts, self.words.ends)
        self.row_of = segment_ids(self.words.offsets)

    def starts(self) -> np.ndarray:
        starts = window_starts(self.words.offsets, self.width)
        has_id = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        return starts[has_id[self.row_of[starts]]]

    def stretches(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Group windows by starting symbol; return window starts, group offsets and group hashes."""
        starts = self.starts()
        symbol_ids = segment_ids(symbol_offsets(self.hashes, _STRETCH_ROUNDS))
        offsets = run_offsets(symbol_ids[starts], self.row_of[starts])
        return (
            starts,
            offsets,
            [segment_sums(part, offsets) for part in self.names(starts)],
        )

    def interiors(self, starts: np.ndarray) -> list[np.ndarray]:
        return [interior_hashes(self.hashes, starts, self.width)]

    def names(self, starts: np.ndarray) -> list[np.ndarray]:
        return window_hashes_128(self.hashes, self.width, starts)

    def ids(self, starts: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(0).to_numpy()[self.row_of[starts]]

    def without(self, starts: np.ndarray) -> pa.Table:
        span_starts, span_ends = merge_spans(
            starts, starts + self.width, self.words.offsets
        )
        next_word_starts = np.append(self.words.starts, len(self.texts.data))[span_ends]
        text_ends = self.texts.offsets[self.row_of[span_starts] + 1]
        spans = self.texts.spans(
            self.words.starts[span_starts], np.minimum(next_word_starts, text_ends)
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": self.texts.without(spans).to_arrow().view(pa.string()),
                "n_words": np.diff(self.words.offsets),
                "n_removed": segment_sums(span_ends - span_starts, spans.offsets),
                "removed": self.texts.span_column(spans),
            }
        )
