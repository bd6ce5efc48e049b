"""Pack tokenized documents into training sequences, splitting only those over the capacity.

Texts are tokenized once. A packing plan is built from the histogram of piece lengths, and each
piece is assigned to a slot in the plan by rank. Token ids are transferred once, in compressed form.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import lengths_to_offsets, segment_ids, concat_ranges
from gaugeflow.llm.core.shards import Shards
from gaugeflow.llm.core.texts import Texts
from gaugeflow.llm.formatting.packing_plan import Layout, plan_packing
from gaugeflow.llm.formatting.tokenizing import Encoder, TokenizerFile
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.session import (
    checkpoint_dataframe,
    create_small_dataframe,
    temporary_settings,
)

_SHARD_BYTES = 4 * 2**20
_PIECE_FIELDS = "doc_id long, piece int, start long, length long, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 1024,
    eos_token_id: int = 2,
    num_groups: int = 128,
) -> DataFrame:
    """Bin-pack the tokens of ``docs`` into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``eos_token_id``. A document over the
    capacity is split into a first piece holding the remainder, then full pieces. Returns one row
    per piece: ``doc_id``, zero-based ``piece``, ``start`` within the document, ``length``,
    ``token_ids`` (little-endian unsigned 32-bit integers), zero-based ``sequence_id``, and
    ``offset`` within the sequence. Sequences have no gaps. ``num_groups`` is the number of rounded
    sizes that the plan is optimised for.

    A null or empty text yields only ``eos_token_id``. Document ids are passed through, so they may
    be null, and duplicate rows are each packed. Pieces of equal length are assigned to slots in the
    order of a hash of their id. Other columns are ignored.
    """
    if capacity < 1 or num_groups < 1:
        raise ValueError("capacity and groups must be positive.")
    spark = docs.sparkSession
    # Workers keep broadcast values across tasks, so each reuses one tokenizer and its word cache.
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Arrow's pool would otherwise retain memory freed by earlier batches and jobs.
            pa.default_memory_pool().release_unused()
            yield _split_into_pieces(
                batch["doc_id"],
                *encoder.value.encode(batch["text"]),
                capacity,
                eos_token_id,
            )

    # Batches are buffered on both sides of the worker's socket, so limit each to one shard.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _SHARD_BYTES}
    ):
        shards = Shards.of(docs, _SHARD_BYTES, tokenize)
    schema = "doc_id long, piece int, length long, shard long, row long"
    pieces = checkpoint_dataframe(shards.map(_list_pieces, schema))
    # Safe to collect: at most one row for each length up to the capacity.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = _slots(spark, plan_packing(histogram, capacity, num_groups))

    hashed_pieces = pieces.select(
        "shard", "row", "length", F.xxhash64("doc_id", "piece").alias("draw")
    )
    placements = (
        with_row_number(hashed_pieces, ["length", "draw"], "rank")
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "shard",
            "row",
            "first_sequence + (rank - first_rank) div pieces AS sequence_id",
            "first_offset + (rank - first_rank) % pieces * length AS offset",
        )
    )
    return shards.meet(
        placements,
        _attach_placements,
        f"{_PIECE_FIELDS}, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``lengths``.

    The lengths let a trainer mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "held.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("held"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("held.doc_id").alias("doc_ids"),
            F.col("held.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    eos_token_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], eos_token_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = segment_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    ends = ((doc_lengths - 1) % capacity + 1)[doc_indices] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": Texts(
                ids.view(np.uint8), lengths_to_offsets(lengths) * ids.itemsize
            ).to_arrow(),
        }
    )


def _list_pieces(shard: int, pieces: pa.RecordBatch) -> pa.Table:
    position = {"shard": np.full(len(pieces), shard), "row": np.arange(len(pieces))}
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "piece", "length")} | position
    )


def _slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Return the range of piece ranks assigned to each run of each layout. Ranks ascend by length.

    The row count is bounded because the plan splits a layout at most a few times per length and
    group.
    """
    runs, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, num_pieces in layout.runs:
            runs.append(
                (length, num_pieces, sequence_id, offset, layout.count * num_pieces)
            )
            offset += length * num_pieces
        sequence_id += layout.count
    rows, rank = [], 1
    for *run, total_pieces in sorted(runs):
        rows.append((*run, rank, rank + total_pieces))
        rank += total_pieces
    columns = (
        "length",
        "pieces",
        "first_sequence",
        "first_offset",
        "first_rank",
        "end_rank",
    )
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} long" for name in columns)
    )


def _attach_placements(
    _: int, pieces: pa.RecordBatch, placements: pa.Table
) -> pa.Table:
    placements = placements.sort_by("row")
    table = pa.table(pieces).append_column("sequence_id", placements["sequence_id"])
    return table.append_column("offset", placements["offset"])
