"""Streaming inference: emit one prediction for each scorable raw message."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.model.forest import Forest
from gaugeflow.model.scoring import with_predicted
from gaugeflow.operators.messages import parse_scorable_readings
from gaugeflow.schema import MESSAGE_KEY, PREDICTION_FIELDS, SENSORS
from gaugeflow.sources.batch_folders import read_batches, write_batch
from gaugeflow.streaming.sinks import StreamJob, fan_out, write_console

# Schema of the streamed prediction history. The last two columns identify the source message.
SCORED_FIELDS = f"{PREDICTION_FIELDS}, partition_id bigint, offset_no bigint"


def select_predictions(scored: DataFrame) -> DataFrame:
    """Select ``SCORED_FIELDS``. Prediction files store the class as a double, e.g. ``3.0``."""
    prediction = F.col("predicted").cast("double").alias("prediction")
    return scored.select(
        "timestamp_envio", *SENSORS, prediction, "classe_real", *MESSAGE_KEY
    )


def score_stream(messages: DataFrame, forest: Forest) -> DataFrame:
    """Parse, filter and score messages. The transformation is stateless and needs no shuffle."""
    return select_predictions(with_predicted(parse_scorable_readings(messages), forest))


def write_history(
    predictions: DataFrame, root: str, checkpoint: str, console: bool = False
) -> StreamJob:
    """Write each non-empty micro-batch to ``root/batch_<id>`` and optionally to the console.

    The checkpoint keeps batch ids increasing across restarts and replays the same messages for a
    retried id, so overwriting that id's directory records every prediction exactly once.
    """
    spark = predictions.sparkSession
    sinks = [partial(write_batch, root=root)]
    writer = fan_out(predictions, [*sinks, write_console] if console else sinks)
    return StreamJob(
        spark, writer, checkpoint, partial(read_batches, spark, root, SCORED_FIELDS)
    )
