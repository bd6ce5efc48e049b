"""Streaming aggregations, written to a table at ``path`` after every micro-batch.

No watermark is set: messages can arrive days late and some producers' clocks run ahead, so one would
drop valid rows. State is one small row per class or time window, regardless of throughput. Partial
aggregation before the shuffle keeps a dominant class or a traffic spike from becoming a hot key.

``messages`` are raw topic records; ``log_df`` is a stream of rows from the prediction archive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.model.forest import Forest
from gaugeflow.model.scoring import predicted_class
from gaugeflow.operators.messages import parse_messages, parse_send_time
from gaugeflow.operators.metrics import is_correct, is_labelled, running_accuracy
from gaugeflow.operators.monitor import latest_prediction, parse_predictions
from gaugeflow.operators.runs import extend_runs
from gaugeflow.schema import MESSAGE_KEY, NORMAL_CLASS, SENSORS
from gaugeflow.session import cached
from gaugeflow.sources.versions import KeyedTable
from gaugeflow.streaming.scoring import score_stream
from gaugeflow.streaming.sinks import StreamJob, upsert_into_table

# Windowed tables grow over time, so they are fully rewritten only every N micro-batches.
_WINDOW_SNAPSHOT_INTERVAL = 20

_BURST_FIELDS = (
    "predicted int, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "events bigint, confirmed bigint"
)


def running_kpis(
    messages: DataFrame, forest: Forest, path: str, checkpoint: str
) -> StreamJob:
    """Maintain one row of cumulative KPIs. Unscorable messages count only as ``received``."""
    df = parse_send_time(parse_messages(messages))
    df = df.withColumns(
        {"predicted": predicted_class(forest), "actual": F.col("classe_real")}
    )
    is_scored = F.col("predicted").isNotNull()
    latest = latest_prediction(MESSAGE_KEY, ["predicted", "actual"], among=is_scored)
    kpis_df = df.agg(
        F.count("*").alias("received"),
        F.count("predicted").alias("events"),
        F.count_if(is_labelled()).alias("labelled"),
        running_accuracy().alias("accuracy"),
        latest["predicted"].alias("last_predicted"),
        latest["actual"].alias("last_actual"),
    )
    return upsert_into_table(kpis_df, [], path, checkpoint)


def running_confusion(log_df: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Maintain a confusion matrix with the event count and latest write time for each cell."""
    confusion_df = (
        parse_predictions(log_df)
        .filter(is_labelled())
        .groupBy("actual", "predicted")
        .agg(F.count("*").alias("events"), F.max("written_at").alias("last_written_at"))
    )
    return upsert_into_table(confusion_df, ["actual", "predicted"], path, checkpoint)


def latest_by_class(log_df: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Maintain the latest reading per predicted class. Late rows never overwrite newer ones."""
    latest_df = (
        parse_predictions(log_df)
        .filter(F.col("predicted").isNotNull())
        .groupBy("predicted")
        .agg(latest_prediction(["log_id"], [*SENSORS, "actual"]).alias("latest"))
        .select("predicted", "latest.*")
        .select("predicted", "log_id", "sent_at", *SENSORS, "actual")
    )
    return upsert_into_table(latest_df, ["predicted"], path, checkpoint)


def class_windows(
    messages: DataFrame,
    forest: Forest,
    path: str,
    checkpoint: str,
    length: str = "10 minutes",
) -> StreamJob:
    """Count events and correct predictions per tumbling ``sent_at`` window and predicted class."""
    windowed_df = (
        parse_predictions(score_stream(messages, forest))
        .groupBy(F.window("sent_at", length), "predicted")
        .agg(F.count("*").alias("events"), F.count_if(is_correct()).alias("correct"))
        .select(
            F.col("window.start").alias("window_start"),
            "predicted",
            "events",
            "correct",
        )
    )
    key_cols = ["window_start", "predicted"]
    return upsert_into_table(
        windowed_df, key_cols, path, checkpoint, _WINDOW_SNAPSHOT_INTERVAL
    )


def sliding_accuracy(
    log_df: DataFrame,
    path: str,
    checkpoint: str,
    length: str = "1 hour",
    step: str = "15 minutes",
) -> StreamJob:
    """Compute accuracy over sliding ``sent_at`` windows."""
    windowed_df = (
        parse_predictions(log_df)
        .filter(is_labelled())
        .groupBy(F.window("sent_at", length, step))
        .agg(F.count("*").alias("labelled"), F.count_if(is_correct()).alias("correct"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "labelled",
            "correct",
            (F.col("correct") / F.col("labelled")).alias("accuracy"),
        )
    )
    return upsert_into_table(
        windowed_df, ["window_start"], path, checkpoint, _WINDOW_SNAPSHOT_INTERVAL
    )


def fault_bursts(
    log_df: DataFrame,
    path: str,
    checkpoint: str,
    gap_seconds: int = 60,
    min_events: int = 3,
) -> StreamJob:
    """Sessionize each predicted fault class into bursts with no gap longer than ``gap_seconds``.

    A session window would send all rows of a class to one task. Instead, each micro-batch is
    aggregated by class and tumbling window of ``gap_seconds``, whose rows always share a session.
    These windows are merged with adjacent stored sessions, and only changed sessions are upserted,
    so a late row can still merge two bursts.

    The table at ``path`` also retains sessions below ``min_events``, since they may still grow.
    """
    spark = log_df.sparkSession
    gap = timedelta(seconds=gap_seconds)
    key_cols = ["predicted", "started_at"]
    schema = StructType.fromDDL(_BURST_FIELDS)
    table = KeyedTable(spark, path, key_cols, schema, _WINDOW_SNAPSHOT_INTERVAL)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = (
            batch_df.groupBy("predicted", F.window("sent_at", f"{gap_seconds} seconds"))
            .agg(
                F.min("sent_at").alias("started_at"),
                F.max("sent_at").alias("ended_at"),
                F.count("*").alias("events"),
                F.count_if(is_correct()).alias("confirmed"),
            )
            .drop("window")
        )
        with cached(windowed_df):
            sessions_df = table.read(before=batch_id)
            changes_df = extend_runs(
                sessions_df, windowed_df, "predicted", gap, ["events", "confirmed"]
            )
            table.upsert(changes_df, batch_id)

    def read_bursts() -> DataFrame:
        return table.read().filter(F.col("events") >= max(min_events, 1))

    faults_df = parse_predictions(log_df).filter(F.col("predicted") != NORMAL_CLASS)
    return StreamJob(
        spark, faults_df.writeStream.foreachBatch(upsert_batch), checkpoint, read_bursts
    )
