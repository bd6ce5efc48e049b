"""Data quality streams on the raw feed: deduplication, quarantine and outlier alerts."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import is_present
from gaugeflow.functions.rows import explode_rows
from gaugeflow.model.scaling import Scaling
from gaugeflow.operators.messages import (
    parse_messages,
    parse_scorable_readings,
    with_rejection_reason,
)
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.streaming.sinks import StreamJob, append_to_table, fan_out

_READING_COLUMNS = (*MESSAGE_KEY, "timestamp_envio", *SENSORS, "classe_real")

# RocksDB keeps unbounded state off-heap; changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drop_resent(messages: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Deduplicate scorable payloads across all partitions and batches, and append them to a table.

    State is a 32-byte digest per distinct payload and never expires. Spark's streaming
    deduplication has no map-side step and would send every duplicate of a payload to one task, so
    each Arrow batch is deduplicated before the shuffle.
    """
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    readings = parse_scorable_readings(messages).select(*_READING_COLUMNS, digest)
    locally_deduped = readings.mapInArrow(_deduplicate_by_digest, readings.schema)
    deduped = locally_deduped.dropDuplicates(["digest"]).drop("digest")
    return replace(
        append_to_table(deduped, path, checkpoint), settings=_ROCKSDB_STATE_SETTINGS
    )


def quarantine(messages: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Route each message to ``path/accepted``, or to ``path/rejected`` with its payload and reason.

    Both are Parquet tables partitioned by ``batch_id``, and a replayed micro-batch overwrites its
    partitions. The job's ``read`` returns the rejected messages.
    """
    spark = messages.sparkSession
    storage = HadoopStorage(messages.sparkSession, path)
    is_rejected = F.col("reason").isNotNull()
    rejected_columns = [*messages.columns, "reason", "first_sensor"]
    # Only rejected messages need their payload, so null it out for the rest to save cache space.
    validated = with_rejection_reason(parse_messages(messages))
    validated = validated.withColumn("payload", F.when(is_rejected, F.col("payload")))

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        tables = {
            "rejected": batch.filter(is_rejected).select(rejected_columns),
            "accepted": batch.filter(~is_rejected).select(*_READING_COLUMNS),
        }
        for name, df in tables.items():
            partition_path = f"{path}/{name}/batch_id={batch_id}"
            storage.set_aside(partition_path)
            df.write.parquet(partition_path)

    storage.make_folder(f"{path}/rejected")
    reader = spark.read.schema(validated.select(rejected_columns).schema)
    writer = fan_out(validated, [route_batch])
    return StreamJob(
        spark, writer, checkpoint, lambda: reader.parquet(f"{path}/rejected")
    )


def range_alerts(
    messages: DataFrame,
    scaling: Scaling,
    path: str,
    checkpoint: str,
    z_threshold: float = 4.0,
) -> StreamJob:
    """Append an alert per value over ``z_threshold`` standard deviations from its training mean."""

    def build_alert_columns(sensor: str, mean: float, std_dev: float) -> dict:
        value = F.col(sensor)
        is_outlier = is_present(value) & (F.abs(value - mean) > z_threshold * std_dev)
        direction = F.when(is_outlier, F.when(value > mean, "high").otherwise("low"))
        return {"sensor": sensor, "sensor_value": value, "direction": direction}

    per_sensor = explode_rows(
        build_alert_columns(*stats) for stats in scaling.per_sensor()
    )
    values = parse_messages(messages).select(*MESSAGE_KEY, per_sensor)
    return append_to_table(
        values.filter(F.col("direction").isNotNull()), path, checkpoint
    )


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["digest"].dictionary_encode().indices.to_numpy()
        yield batch.take(np.unique(codes, return_index=True)[1])
