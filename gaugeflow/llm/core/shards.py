"""Store a corpus as compressed shards of a few megabytes and aggregate by key across them.

One Spark row per word or byte is too expensive for operators that work at that granularity.
Instead, each shard sends its distinct keys as packed arrays, one per key range. Responses preserve
the request order, so positions do not need to be shuffled with the keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import run_offsets
from gaugeflow.llm.core.frames import select_id_and_text
from gaugeflow.llm.core.texts import Texts, split_batches_by_size
from gaugeflow.llm.core.waves import scratch_folder, wave_count
from gaugeflow.session import checkpoint_dataframe, get_parallelism

SHARD_BYTES = 2 * 2**20

# Schema of the requests and responses exchanged between shards and key buckets.
MESSAGE_FIELDS = "bucket long, shard long, body binary"

# Lower and upper bounds on the bytes of input text per bucket.
_LEAST_BUCKET_BYTES = 2**17
_MOST_BUCKET_BYTES = 2**23

# On text tokenised into words, the quick level is twice as fast and its output is 5% larger.
_ZSTD_LEVEL, QUICK_ZSTD_LEVEL = 3, 1

# Parquet options for megabyte-sized values that are already compressed.
PACKED_PARQUET = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

Batches = Iterable[pa.RecordBatch]
MessageHandler = Callable[[int, pa.RecordBatch, pa.Table], pa.Table]


@dataclass(frozen=True)
class Shards:
    """Numbered shards, persisted to shared storage so that task retries read identical data."""

    frame: DataFrame
    known_size: int | None = None

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        convert: Callable[[Batches], Batches] = iter,
    ) -> "Shards":
        """Shard ``doc_id`` and ``text``, apply ``convert`` and checkpoint. Rows are never split."""
        return cls(
            checkpoint_dataframe(_pack_shards(docs, shard_bytes, convert, _ZSTD_LEVEL))
        )

    @classmethod
    @contextmanager
    def temporary(
        cls,
        docs: DataFrame,
        shard_bytes: int = SHARD_BYTES,
        convert: Callable[[Batches], Batches] = iter,
    ) -> Iterator["Shards"]:
        """Create shards as ``of`` does, and delete them when the ``with`` block exits."""
        spark = docs.sparkSession
        packed_df = _pack_shards(docs, shard_bytes, convert, QUICK_ZSTD_LEVEL)
        with scratch_folder(spark) as temp_dir:
            packed_df.write.options(**PACKED_PARQUET).parquet(temp_dir)
            stored_df = spark.read.schema(packed_df.schema).parquet(temp_dir)
            yield cls(stored_df, cls(stored_df).size())

    def size(self) -> int:
        """Return the total uncompressed size in bytes, with a minimum of 1."""
        return self.known_size or self.frame.agg(F.sum("size")).first()[0] or 1

    def in_waves(self, max_waves: int) -> list["Shards"]:
        """Assign shards to waves round-robin, keeping the waves balanced even with few shards.

        Each wave's size is estimated as an equal share of the total to avoid an extra Spark job.
        """
        total_bytes = self.size()
        num_waves = wave_count(total_bytes, max_waves)
        # A shard ID holds the partition ID in its upper bits and the row index in its lower 33.
        index = F.shiftright("shard", 33) + F.col("shard") % 2**33
        wave_dfs = (
            self.frame.filter(index % num_waves == wave) for wave in range(num_waves)
        )
        return [Shards(df, total_bytes // num_waves) for df in wave_dfs]

    def bucket_count(self) -> int:
        """Choose a bucket count that caps bucket size and uses all cores, given enough data."""
        total_bytes = self.size()
        parallelism = min(
            2 * get_parallelism(self.frame.sparkSession),
            total_bytes / _LEAST_BUCKET_BYTES,
        )
        return math.ceil(max(total_bytes / _MOST_BUCKET_BYTES, parallelism))

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(shard_id, rows)`` to each shard."""

        def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, payload in zip(batch["shard"], batch["rows"]):
                    yield from func(shard_id.as_py(), decompress(payload)).to_batches()

        return self.frame.mapInArrow(apply, schema)

    def meet(
        self, messages: DataFrame, handler: MessageHandler, schema: str
    ) -> DataFrame:
        """Cogroup with ``messages`` on ``shard`` and call ``handler(shard_id, rows, received)``."""

        def apply(shard: pa.Table, received: pa.Table) -> pa.Table:
            return handler(
                shard["shard"][0].as_py(), decompress(shard["rows"][0]), received
            )

        cogrouped = self.frame.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(apply, schema)


@dataclass(frozen=True)
class KeyedReducer:
    """Reduce values by key across the corpus and map the result back to each occurrence.

    ``ask`` runs on each shard, ``answer`` on each bucket and ``read`` on each shard again. Map-side
    aggregation sends each key once per shard, which limits skew from hot keys. Results saturate at
    the maximum of ``dtype``.

    Keys are one or two arrays of hashes. The first hash selects the bucket and supplies a 32-bit
    fingerprint, so a few keys in ten thousand collide. This is acceptable for filters that tolerate
    overestimates. With ``wide``, the full second hash is also sent to distinguish colliding keys.
    """

    buckets: int
    reduce: np.ufunc
    dtype: str
    wide: bool = False

    def ask(
        self, shard_id: int, keys: Sequence[np.ndarray], values: np.ndarray | int
    ) -> pa.Table:
        """Pre-aggregate a shard's per-occurrence values by key and build one request per bucket."""
        order, runs = _sorted_runs(keys)
        unique_indices = order[runs[:-1]]
        records = np.empty(len(unique_indices), self._record)
        records["tag"] = keys[0][unique_indices]
        if self.wide:
            records["check"] = keys[1][unique_indices]
        records["value"] = self._reduced(
            np.broadcast_to(values, len(order))[order], runs
        )
        buckets = (
            (keys[0][unique_indices] >> 32) * np.uint64(self.buckets) >> 32
        ).view(np.int64)
        return parcels(buckets, np.full(len(buckets), shard_id), records)

    def answer(self, requests: pa.Table) -> pa.Table:
        """Reduce one bucket's requests into responses. Position messages pass through unchanged."""
        if requests["bucket"][0].as_py() < 0:
            return requests
        payloads = Texts.from_arrow(requests["body"])
        records = payloads.data.view(self._record)
        keys = [records["check"], records["tag"]] if self.wide else [records["tag"]]
        order, runs = _sorted_runs([np.ascontiguousarray(part) for part in keys])
        results = np.empty(len(records), self.dtype)
        results[order] = np.repeat(
            self._reduced(records["value"][order], runs), np.diff(runs)
        )
        offsets = payloads.offsets // records.itemsize * results.itemsize
        return requests.set_column(
            2, "body", Texts(results.view(np.uint8), offsets).to_arrow()
        )

    def settle(self, requests: DataFrame) -> DataFrame:
        """Shuffle requests by bucket and compute their responses."""
        return requests.groupBy("bucket").applyInArrow(
            lambda rows: self.answer(rows), MESSAGE_FIELDS
        )

    def read(self, keys: Sequence[np.ndarray], messages: pa.Table) -> np.ndarray:
        """Return the corpus-wide aggregate for each of the ``keys`` the shard passed to ``ask``."""
        bucket = pc.field("bucket")
        responses = messages.filter((bucket >= 0) & (bucket < self.buckets)).sort_by(
            "bucket"
        )
        order, runs = _sorted_runs(keys)
        results = np.empty(len(order), self.dtype)
        results[order] = np.repeat(
            unpack_messages(responses, self.dtype), np.diff(runs)
        )
        return results

    @property
    def _record(self) -> np.dtype:
        check_fields = [("check", "<u8")] if self.wide else []
        return np.dtype([*check_fields, ("tag", "<u4"), ("value", self.dtype)])

    def _reduced(self, values: np.ndarray, runs: np.ndarray) -> np.ndarray:
        results = self.reduce.reduceat(values.astype(np.int64), runs[:-1])
        return np.minimum(results, np.iinfo(self.dtype).max)


def parcels(
    buckets: np.ndarray, shard_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack consecutive ``records`` with the same bucket and shard into one message row."""
    runs = run_offsets(buckets, shard_ids)
    payloads = Texts(records.view(np.uint8), runs * records.itemsize).to_arrow()
    return pa.table(
        {"bucket": buckets[runs[:-1]], "shard": shard_ids[runs[:-1]], "body": payloads}
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype | str) -> np.ndarray:
    """Decode message payloads into a single array of records, preserving order."""
    return Texts.from_arrow(messages["body"]).data.view(dtype)


def encode_positions(shard_id: int, *positions: np.ndarray) -> pa.Table:
    """Delta-encode sorted position arrays in a message routed back via the shard's own bucket."""
    payload = compress(
        pa.record_batch({"steps": [np.diff(array, prepend=0) for array in positions]})
    )
    return pa.table({"bucket": [-1 - shard_id], "shard": [shard_id], "body": [payload]})


def decode_positions(messages: pa.Table) -> list[np.ndarray]:
    """Decode the position arrays from a shard's ``encode_positions`` message."""
    (payload,) = messages.filter(pc.field("bucket") < 0)["body"]
    return [
        np.cumsum(deltas.values.to_numpy()) for deltas in decompress(payload)["steps"]
    ]


def _pack_shards(
    docs: DataFrame, shard_bytes: int, convert: Callable[[Batches], Batches], level: int
) -> DataFrame:
    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in convert(split_batches_by_size(batches, shard_bytes)):
            yield pa.record_batch(
                {"size": [batch.nbytes], "rows": [compress(batch, level)]}
            )

    packed_df = select_id_and_text(docs).mapInArrow(pack, "size long, rows binary")
    return packed_df.withColumn("shard", F.monotonically_increasing_id())


def _sorted_runs(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys[0])
    return order, run_offsets(*(part[order] for part in keys))


def compress(batch: pa.RecordBatch, level: int = _ZSTD_LEVEL) -> bytes:
    """Serialise a record batch as a Zstandard-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", level), use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialise a record batch written by ``compress``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
