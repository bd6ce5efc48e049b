"""Checkpointed streaming jobs and their sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeflow.session import (
    SHUFFLE_PARTITIONS,
    cached,
    get_parallelism,
    temporary_settings,
)
from gaugeflow.sources.versions import KeyedTable

BatchSink = Callable[[DataFrame, int], None]

# Micro-batches up to this size are written as one file, so at normal load 50 files are 50 batches.
_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that resumes from its checkpoint on restart.

    ``read`` returns the output so far. ``settings`` apply to this query only, not to the session.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    read: Callable[[], DataFrame]
    settings: Mapping[str, str | int] = field(default_factory=dict)

    @contextmanager
    def running(self, until_caught_up: bool = False) -> Iterator[StreamingQuery]:
        """Run the query within a ``with`` block, then stop it and raise its exception, if any."""
        trigger = (
            {"availableNow": True}
            if until_caught_up
            else {"processingTime": "0 seconds"}
        )
        with temporary_settings(self.spark, self.settings):
            query = self.writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint
            )
        try:
            yield query
        finally:
            query.stop()
        if error := query.exception():
            raise error

    def run(self, until_caught_up: bool = False) -> None:
        """Run until interrupted or, optionally, until data available at startup is processed."""
        with self.running(until_caught_up) as query:
            query.awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data in as many micro-batches as needed and return the output."""
        self.run(until_caught_up=True)
        return self.read()


def small_state_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings for small aggregates. Each state partition writes a file per micro-batch."""
    return {SHUFFLE_PARTITIONS: max(4, get_parallelism(spark) // 50)}


def append_to_table(
    stream: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to a Parquet table. Spark's file sink log makes each row visible exactly once."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    reader = spark.read.schema(stream.schema)
    return StreamJob(spark, writer, checkpoint, lambda: reader.parquet(path))


def upsert_into_table(
    aggregates: DataFrame,
    keys: Sequence[str],
    path: str,
    checkpoint: str,
    snapshot_every: int = 1,
) -> StreamJob:
    """After each micro-batch, upsert a streaming aggregate's changed rows into a ``KeyedTable``."""
    spark = aggregates.sparkSession
    table = KeyedTable(spark, path, keys, aggregates.schema, snapshot_every)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(spark, writer, checkpoint, table.read, small_state_settings(spark))


def fan_out(stream: DataFrame, sinks: Sequence[BatchSink]) -> DataStreamWriter:
    """Compute each micro-batch once and, unless it is empty, write it to every sink in order.

    All sinks share one query, so they advance together and a failure in any stops them all. Each
    must tolerate a replay of the last micro-batch after a restart.
    """

    def write_to_sinks(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # count() materializes the cache on all cores; an emptiness check would use just one.
            if row_count := batch.count():
                for sink in sinks:
                    sink(batch.coalesce(ceil(row_count / _MIN_ROWS_PER_FILE)), batch_id)

    return stream.writeStream.foreachBatch(write_to_sinks)


def write_console(batch: DataFrame, batch_id: int, rows: int = 20) -> None:
    """Print the first rows of a micro-batch, untruncated, in the style of Spark's console sink."""
    print(f"Batch: {batch_id}")
    batch.show(rows, truncate=False)
