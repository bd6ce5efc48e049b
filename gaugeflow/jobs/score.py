"""Score the telemetry topic with a streaming job or a batch backfill."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.model.scoring import with_scores
from gaugeflow.model.store import load_model
from gaugeflow.operators.feed import arrival_day
from gaugeflow.operators.messages import parse_scorable_readings
from gaugeflow.schema import MESSAGE_KEY
from gaugeflow.sources.replacing import replace_folders
from gaugeflow.sources.tables import rebalance_for_write
from gaugeflow.sources.topics import StartingOffsets, open_topic
from gaugeflow.streaming.scoring import score_stream, write_history
from gaugeflow.streaming.sinks import StreamJob


def score_topic(
    spark: SparkSession,
    source: str,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    starting: StartingOffsets = "latest",
    console: bool = False,
) -> StreamJob:
    """Build a streaming job that scores the topic at ``source``.

    Scores are written to per-batch directories under ``output_path``. The model is loaded once,
    when the job is built. An existing checkpoint takes precedence over ``starting``.
    """
    model = load_model(spark, model_path)
    messages = open_topic(source).subscribe(spark, checkpoint_path, starting)
    return write_history(
        score_stream(messages, model), output_path, checkpoint_path, console
    )


def backfill_scores(
    messages: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score stored ``messages`` into a table partitioned by arrival day, and return that table.

    Only the partitions for days present in ``messages`` are overwritten.
    """
    spark = messages.sparkSession
    scores = with_scores(
        parse_scorable_readings(messages), load_model(spark, model_path)
    ).select(
        *MESSAGE_KEY, arrival_day(), "predicted", "confidence", "fault_probability"
    )
    rebalanced_df = rebalance_for_write(scores, "arrival_day", MESSAGE_KEY)
    replace_folders(
        rebalanced_df, output_path, "arrival_day", "arrival_day=", "parquet"
    )
    return spark.read.schema(scores.schema).parquet(output_path).select(scores.columns)
