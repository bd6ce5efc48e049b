"""Remove all long duplicate byte strings, using suffix arrays over blocks of bounded size.

A single task cannot sort the suffixes of the whole corpus. Windows are therefore partitioned by a
content-defined anchor, which puts all copies of a string in the same block. Each block is then
searched using its Burrows-Wheeler transform.

Boilerplate would cause skew by sending a third of the corpus to one anchor. A window containing
only such hot chunks is instead counted by a 128-bit hash, which each shard sends once regardless
of how often it occurs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeflow.llm.core.arrays import (
    chunk_segments,
    merge_spans,
    mix_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes_128,
)
from gaugeflow.llm.core.shards import (
    MESSAGE_FIELDS,
    SHARD_BYTES,
    Shards,
    KeyedReducer,
    encode_positions,
    parcels,
    decode_positions,
    unpack_messages,
)
from gaugeflow.llm.core.texts import SPANS_TYPE, Texts
from gaugeflow.llm.dedup.anchors import Chunks
from gaugeflow.llm.dedup.burrows_wheeler import substring_classes

_BLOCK_BYTES = 2**19
_SPAN_DTYPE = np.dtype([("start", "<i8"), ("end", "<i8")])
_EXCERPT_FIELDS = f"{MESSAGE_FIELDS}, anchor long, start long"
_RESULT_FIELDS = (
    f"doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE}"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    crowded_above: int = 1000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns, for every row of ``docs``: ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed``
    and the maximal ``removed`` byte spans. All occurrences are removed, whether in one document or
    several, and even if they overlap. Matches never cross document boundaries. ``kept`` is binary
    because a removal may split a multi-byte character.

    ``crowded_above`` limits the number of excerpts per anchor, and therefore the block size. It
    does not affect the result.

    Null texts are treated as empty. Ids are only passed through, so they may be null, and a
    duplicate row counts as another occurrence. Other columns are ignored.
    """
    if min_bytes < 2 or not 0 < crowded_above < 2**16 - 1:
        raise ValueError(
            "min_bytes must be at least 2, and crowded_above from 1 to 65,534."
        )
    shards = Shards.of(docs, shard_bytes)
    n_buckets = shards.bucket_count()
    chunk_counter = KeyedReducer(n_buckets, np.add, "<u2")
    window_counter = KeyedReducer(n_buckets, np.add, "u1", wide=True)

    def count_chunks(shard: int, rows: pa.RecordBatch) -> pa.Table:
        return chunk_counter.ask(
            shard, [Chunks(Texts.from_arrow(rows["text"]), min_bytes).names], 1
        )

    def route_windows(shard: int, rows: pa.RecordBatch, messages: pa.Table) -> pa.Table:
        texts = Texts.from_arrow(rows["text"])
        chunks = Chunks(texts, min_bytes)
        excerpts = chunks.excerpts(
            chunk_counter.read([chunks.names], messages), crowded_above
        )
        starts = excerpts.starts
        ends = excerpts.ends
        has_anchor = excerpts.has_anchor
        anchors = excerpts.anchors[has_anchor].view(np.int64)
        excerpt_columns = {
            # Excerpt buckets are numbered after the reducer's buckets.
            "bucket": n_buckets + anchors % n_buckets,
            "shard": np.full(len(anchors), shard),
            "body": texts.excerpts(starts[has_anchor], ends[has_anchor]).to_arrow(),
            "anchor": anchors,
            "start": starts[has_anchor],
        }
        hot_starts = concat_ranges(
            starts[~has_anchor], (ends - starts - min_bytes + 1)[~has_anchor]
        )
        requests = window_counter.ask(
            shard, _hash_windows(texts, hot_starts, min_bytes), 1
        )
        messages = [
            pa.table(excerpt_columns),
            requests,
            encode_positions(shard, hot_starts),
        ]
        return pa.concat_tables(messages, promote_options="default")

    def process_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["bucket"][0].as_py() >= n_buckets:
            return _search_bucket(bucket, min_bytes)
        return window_counter.answer(bucket.drop_columns(["anchor", "start"]))

    def remove_duplicates(_: int, rows: pa.RecordBatch, messages: pa.Table) -> pa.Table:
        texts, (hot_starts,) = Texts.from_arrow(rows["text"]), decode_positions(
            messages
        )
        hot_starts = hot_starts[
            window_counter.read(_hash_windows(texts, hot_starts, min_bytes), messages)
            > 1
        ]
        anchored_spans = unpack_messages(
            messages.filter(pc.field("bucket") >= n_buckets), _SPAN_DTYPE
        )
        starts = np.append(anchored_spans["start"], hot_starts)
        ends = np.append(anchored_spans["end"], hot_starts + min_bytes)
        spans = texts.spans(*merge_spans(starts, ends, texts.offsets))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "kept": texts.without(spans).to_arrow(),
                "n_bytes": np.diff(texts.offsets),
                "n_removed": segment_sums(spans.ends - spans.starts, spans.offsets),
                "removed": texts.span_column(spans),
            }
        )

    chunk_counts = chunk_counter.settle(shards.map(count_chunks, MESSAGE_FIELDS))
    routed = shards.meet(chunk_counts, route_windows, _EXCERPT_FIELDS)
    responses = routed.groupBy("bucket").applyInArrow(process_bucket, MESSAGE_FIELDS)
    return shards.meet(responses, remove_duplicates, _RESULT_FIELDS)


def _hash_windows(texts: Texts, starts: np.ndarray, width: int) -> list[np.ndarray]:
    """Return 128-bit hashes of the windows at ascending ``starts``, reading only their bytes."""
    span_starts, span_ends = merge_spans(starts, starts + width, texts.offsets)
    covered = texts.excerpts(span_starts, span_ends)
    span_ids = np.searchsorted(span_starts, starts, side="right") - 1
    positions = starts - span_starts[span_ids] + covered.offsets[span_ids]
    return window_hashes_128(
        mix_hashes(covered.data.astype(np.uint64)), width, positions
    )


def _search_bucket(excerpts: pa.Table, width: int) -> pa.Table:
    """Return messages for each shard listing the duplicate spans in its excerpts."""
    excerpts = excerpts.sort_by("anchor")
    encoded = excerpts["body"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, frequencies = np.unique(codes, return_index=True, return_counts=True)
    distinct_excerpts = Texts.from_arrow(encoded.dictionary)
    anchor_offsets = run_offsets(excerpts["anchor"].to_numpy()[first_rows])
    spans = distinct_excerpts.spans(
        *_find_repeated_spans(distinct_excerpts, frequencies, anchor_offsets, width)
    )

    shard_order = np.argsort(excerpts["shard"].to_numpy())
    counts = np.diff(spans.offsets)[codes[shard_order]]
    rows = np.repeat(shard_order, counts)
    span_ids = concat_ranges(spans.offsets[codes[shard_order]], counts)
    shifts = excerpts["start"].to_numpy()[rows] - distinct_excerpts.offsets[codes[rows]]
    records = np.empty(len(rows), _SPAN_DTYPE)
    records["start"], records["end"] = (
        spans.starts[span_ids] + shifts,
        spans.ends[span_ids] + shifts,
    )
    return parcels(
        excerpts["bucket"].to_numpy()[rows], excerpts["shard"].to_numpy()[rows], records
    )


def _find_repeated_spans(
    excerpts: Texts, frequencies: np.ndarray, anchor_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate spans in distinct ``excerpts``, grouped by anchor at ``anchor_offsets``.

    An excerpt that occurs more than once is a duplicate in its entirety. An anchor therefore needs
    a search only if one of its excerpts occurs once and there is another to compare it with.
    """
    starts = excerpts.offsets[:-1]
    ends = excerpts.offsets[1:]
    spans = [(starts[frequencies > 1], ends[frequencies > 1])]
    needs_search = (np.diff(anchor_offsets) > 1) & (
        segment_sums(frequencies == 1, anchor_offsets) > 0
    )
    candidates = np.flatnonzero(needs_search[segment_ids(anchor_offsets)])
    candidate_offsets = lengths_to_offsets(np.diff(anchor_offsets)[needs_search])
    byte_offsets = lengths_to_offsets(
        np.diff(excerpts.offsets[anchor_offsets])[needs_search]
    )

    for start, end in chunk_segments(byte_offsets, _BLOCK_BYTES):
        members = candidates[candidate_offsets[start] : candidate_offsets[end]]
        block = excerpts.excerpts(starts[members], ends[members])
        window_counts = np.diff(block.offsets) - width + 1
        classes = substring_classes(block.data, width)[
            concat_ranges(block.offsets[:-1], window_counts)
        ]
        occurrences = np.bincount(
            classes, np.repeat(frequencies[members], window_counts)
        )
        duplicate_starts = concat_ranges(starts[members], window_counts)[
            occurrences[classes] > 1
        ]
        spans.append(
            merge_spans(duplicate_starts, duplicate_starts + width, excerpts.offsets)
        )
    return merge_spans(*map(np.concatenate, zip(*spans)), excerpts.offsets)
