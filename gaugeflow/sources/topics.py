"""The telemetry topic, backed by Kafka or by a Parquet folder that emulates it.

Subscribing returns a stream of ``partition_id``, ``offset_no``, ``appended_at`` and ``payload``.
"""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.joins import MAX_BROADCAST_ROWS
from gaugeflow.schema import MESSAGE_FIELDS
from gaugeflow.session import get_parallelism
from gaugeflow.sources.storage import SUCCESS_MARKER_OPTIONS, HadoopStorage
from gaugeflow.sources.tables import stream_parquet

DEFAULT_TOPIC = "kafka://localhost:9092/telemetry.raw"

StartingOffsets = Literal["latest", "earliest"]

_KAFKA_SCHEME = "kafka://"
_KAFKA_FORMAT = "kafka"
_MESSAGES_PER_TASK = 1_000_000

# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_ROW_MASK = 2**33 - 1


class Topic(Protocol):
    """Publish/subscribe interface for messages without keys."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` of each row."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: StartingOffsets
    ) -> DataFrame:
        """Stream messages. ``starting_offsets`` applies only when ``checkpoint`` is first used."""


def open_topic(location: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://servers/name``, otherwise a ``FolderTopic``."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {location}")
    return KafkaTopic(servers, name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        (
            messages.select(F.col("payload").alias("value"))
            .write.format(_KAFKA_FORMAT)
            .options(**{"kafka.bootstrap.servers": self.servers, "topic": self.name})
            .mode("append")
            .save()
        )

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: StartingOffsets
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "maxOffsetsPerTrigger": get_parallelism(spark) * _MESSAGES_PER_TASK,
            # Split a hot partition's offset range across multiple tasks.
            "maxRecordsPerPartition": _MESSAGES_PER_TASK,
        }
        return spark.readStream.load(format=_KAFKA_FORMAT, **options).select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").cast("timestamp_ntz").alias("appended_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder. Does not support concurrent publishers."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with one topic partition per task, at offsets above all existing ones.

        Columns other than ``payload`` are also stored so messages can be traced to their source.
        """
        last_offset = (
            self.records(messages.sparkSession).agg(F.max("offset_no")).first()[0]
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        metadata_cols = {
            "partition_id": F.spark_partition_id().cast("bigint"),
            "offset_no": F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
            + first_offset,
            "appended_at": F.localtimestamp(),
        }
        self.append(messages.withColumns(metadata_cols))

    def append(self, records: DataFrame) -> None:
        """Append records that already have a partition, offset and arrival time."""
        records.write.parquet(self.path, mode="append")

    def records(self, spark: SparkSession, schema: str = MESSAGE_FIELDS) -> DataFrame:
        """Read all records currently in the topic."""
        HadoopStorage(spark, self.path).make_folder(self.path)
        return spark.read.schema(schema).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting_offsets: StartingOffsets
    ) -> DataFrame:
        HadoopStorage(spark, self.path).make_folder(self.path)
        stream_df = stream_parquet(spark, self.path, MESSAGE_FIELDS, spread=True)

        storage = HadoopStorage(spark, checkpoint)
        backlog_path = f"{checkpoint}/backlog_ends"
        has_started = storage.is_finished(backlog_path) or storage.exists(
            f"{checkpoint}/offsets"
        )
        if starting_offsets == "latest" and not has_started:
            end_offsets_df = (
                self.records(spark)
                .groupBy("partition_id")
                .agg(F.max("offset_no").alias("end"))
            )
            storage.set_aside(backlog_path)
            end_offsets_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(backlog_path)
        if not storage.is_finished(backlog_path):
            return stream_df

        end_offsets_df = spark.read.schema("partition_id bigint, end bigint").parquet(
            backlog_path
        )
        if end_offsets_df.count() <= MAX_BROADCAST_ROWS:
            end_offsets_df = F.broadcast(end_offsets_df)
        is_new = F.col("end").isNull() | (F.col("offset_no") > F.col("end"))
        return (
            stream_df.join(end_offsets_df, "partition_id", "left")
            .filter(is_new)
            .drop("end")
        )
