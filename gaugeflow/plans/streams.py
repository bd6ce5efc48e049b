"""Queries that run a streaming job over a table until it has caught up, then read its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.monitor import Monitor
from gaugeflow.jobs.score import score_topic
from gaugeflow.model.store import load_model, load_scaling
from gaugeflow.operators.feed import split_into_chunks
from gaugeflow.plans import shared_sql as sql
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.session import new_run_folder
from gaugeflow.sources.batch_folders import get_last_batch_id
from gaugeflow.sources.tables import read_table, stream_table, table_path
from gaugeflow.sources.topics import FolderTopic
from gaugeflow.streaming import figures, hygiene

_SCORED_CTES = f"WITH RECURSIVE {sql.MESSAGES_CTES}, {sql.scored('scorable_messages')}"
_SCORED_COLUMNS = (
    *MESSAGE_KEY,
    "timestamp_envio",
    *SENSORS,
    "prediction",
    "classe_real",
)


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full topic, write to batch directories and the console, and return the history."""
    source_path = table_path(data_dir, "telemetry_messages")
    locations = _create_stream_locations(spark, "score")
    job = score_topic(
        spark, source_path, data_dir, *locations, starting="earliest", console=True
    )
    return job.catch_up().select(*_SCORED_COLUMNS)


SCORE_MESSAGE_STREAM_SQL = f"""
{_SCORED_CTES}
SELECT partition_id, offset_no, nullif(timestamp_envio, '') AS timestamp_envio, {sql.SENSOR_LIST},
    CAST(predicted AS DOUBLE) AS prediction, classe_real
FROM scored
"""


def resume_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart where the second half of the messages arrives while scoring is stopped.

    Returns the history after both runs, with ``run_no`` identifying the run that wrote each batch.
    """
    history_dir, checkpoint_dir = _create_stream_locations(spark, "resume")
    topic = FolderTopic(new_run_folder(spark, "topic"))
    first_half_df, second_half_df = split_into_chunks(
        read_table(spark, data_dir, "telemetry_messages"), 2
    )

    def append_and_score(messages_df: DataFrame) -> DataFrame:
        topic.append(messages_df)
        return score_topic(
            spark, topic.path, data_dir, history_dir, checkpoint_dir, "earliest"
        ).catch_up()

    append_and_score(first_half_df)
    run_no = F.when(
        F.col("batch_id") <= get_last_batch_id(spark, history_dir), 1
    ).otherwise(2)
    return append_and_score(second_half_df).select(
        *MESSAGE_KEY, "prediction", "classe_real", "batch_id", run_no.alias("run_no")
    )


def follow_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a topic at its latest offsets, then publish all messages while the job runs.

    Stops the job once it has caught up and returns the prediction history.
    """
    topic = FolderTopic(new_run_folder(spark, "topic"))
    locations = _create_stream_locations(spark, "follow")
    job = score_topic(spark, topic.path, data_dir, *locations, starting="latest")
    with job.running() as query:
        topic.append(read_table(spark, data_dir, "telemetry_messages", spread=True))
        query.processAllAvailable()
    return job.read().select(*_SCORED_COLUMNS)


FOLLOW_LIVE_TOPIC_SQL = SCORE_MESSAGE_STREAM_SQL


def refresh_monitor_while_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard KPIs every three seconds while the scoring job consumes the topic.

    Reads only committed batches, from both the existing history and the one being written.
    Returns one row per refresh; the last refresh runs after the job's final batch.
    """
    history_dir, checkpoint_dir = _create_stream_locations(spark, "live")
    dashboard_dir = new_run_folder(spark, "monitor")
    history_paths = [table_path(data_dir, "history_files"), history_dir]
    monitor = Monitor(spark, history_paths, dashboard_dir, finished_only=True)
    source_path = table_path(data_dir, "telemetry_messages")
    job = score_topic(
        spark, source_path, data_dir, history_dir, checkpoint_dir, starting="earliest"
    )
    with job.running(until_caught_up=True) as query:
        for refresh_no, kpis_df in enumerate(monitor.watch(lambda: query.isActive), 1):
            snapshot_df = kpis_df.select(F.lit(refresh_no).alias("refresh_no"), "*")
            snapshot_df.write.parquet(f"{dashboard_dir}/trace", mode="append")
    return spark.read.parquet(f"{dashboard_dir}/trace")


def stream_running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative KPIs directly from the raw message stream."""
    messages_df = _read_message_stream(spark, data_dir)
    model = load_model(spark, data_dir)
    return figures.running_kpis(
        messages_df, model, *_create_stream_locations(spark, "kpis")
    ).catch_up()


STREAM_RUNNING_KPIS_SQL = f"""
{_SCORED_CTES},
latest AS (
    SELECT * FROM scored
    ORDER BY sent_at DESC NULLS LAST, partition_id DESC, offset_no DESC LIMIT 1)
SELECT (SELECT count(*) FROM messages) AS received, count(*) AS events, count(actual) AS labelled,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    (SELECT predicted FROM latest) AS last_predicted, (SELECT actual FROM latest) AS last_actual
FROM scored
"""


def stream_class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by class and ten-minute send-time window. Late data updates the counts."""
    messages_df = _read_message_stream(spark, data_dir)
    model = load_model(spark, data_dir)
    return figures.class_windows(
        messages_df, model, *_create_stream_locations(spark, "windows")
    ).catch_up()


STREAM_CLASS_WINDOWS_SQL = f"""
{_SCORED_CTES}
SELECT time_bucket(INTERVAL 10 MINUTES, sent_at) AS window_start, predicted, count(*) AS events,
    count(*) FILTER (predicted = actual) AS correct
FROM scored WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_confusion_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of predictions into a stored confusion matrix."""
    return figures.running_confusion(
        _read_log_stream(spark, data_dir), *_create_stream_locations(spark, "cells")
    ).catch_up()


STREAM_CONFUSION_UPSERT_SQL = f"""
WITH {sql.LOG_CTES}
SELECT actual, predicted, count(*) AS events, max(written_at) AS last_written_at
FROM labelled_log GROUP BY ALL
"""


def stream_sliding_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over a one-hour window that slides every 15 minutes."""
    return figures.sliding_accuracy(
        _read_log_stream(spark, data_dir), *_create_stream_locations(spark, "hours")
    ).catch_up()


STREAM_SLIDING_ACCURACY_SQL = f"""
WITH {sql.LOG_CTES}
SELECT time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(15 * step) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS labelled,
    count(*) FILTER (predicted = actual) AS correct, correct / labelled AS accuracy
FROM labelled_log, range(4) AS steps(step) WHERE sent_at IS NOT NULL GROUP BY window_start
"""


def stream_latest_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a status table with the latest reading for each predicted class."""
    return figures.latest_by_class(
        _read_log_stream(spark, data_dir), *_create_stream_locations(spark, "status")
    ).catch_up()


STREAM_LATEST_BY_CLASS_SQL = f"""
WITH {sql.LOG_CTES}
SELECT predicted, log_id, sent_at, {sql.SENSOR_LIST}, actual
FROM typed_log WHERE predicted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY predicted ORDER BY sent_at DESC NULLS LAST, log_id DESC) = 1
"""


def stream_fault_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fault predictions into bursts, so that operators get one alert per incident."""
    return figures.fault_bursts(
        _read_log_stream(spark, data_dir), *_create_stream_locations(spark, "bursts")
    ).catch_up()


STREAM_FAULT_BURSTS_SQL = f"""
WITH {sql.LOG_CTES},
faults AS (SELECT * FROM typed_log WHERE predicted <> 0 AND sent_at IS NOT NULL),
{sql.runs("faults", "predicted", "predicted", "sent_at")}
SELECT predicted, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS events,
    count(*) FILTER (predicted = actual) AS confirmed
FROM in_runs GROUP BY predicted, run_no HAVING count(*) >= 3
"""


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages, emitting each scorable reading once."""
    return hygiene.drop_resent(
        _read_message_stream(spark, data_dir), *_create_stream_locations(spark, "once")
    ).catch_up()


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that scoring would silently drop, recording the reason."""
    job = hygiene.quarantine(
        _read_message_stream(spark, data_dir),
        *_create_stream_locations(spark, "quarantine"),
    )
    return job.catch_up().select(*MESSAGE_KEY, "reason", "first_sensor")


_FIRST_NULL = ", ".join(f"if({sensor} IS NULL, '{sensor}', NULL)" for sensor in SENSORS)
_FIRST_NAN = ", ".join(f"if(isnan({sensor}), '{sensor}', NULL)" for sensor in SENSORS)
STREAM_QUARANTINE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT partition_id, offset_no,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN coalesce({_FIRST_NULL}) IS NOT NULL THEN 'missing_sensor'
        ELSE 'nan_sensor' END AS reason,
    CASE WHEN body IS NOT NULL THEN coalesce({_FIRST_NULL}, {_FIRST_NAN}) END AS first_sensor
FROM messages WHERE NOT scorable
"""


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on live sensor values more than four standard deviations from the training mean."""
    messages_df = _read_message_stream(spark, data_dir)
    scaling = load_scaling(spark, data_dir)
    return hygiene.range_alerts(
        messages_df, scaling, *_create_stream_locations(spark, "alerts")
    ).catch_up()


STREAM_RANGE_ALERTS_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT partition_id, offset_no, sensor, sensor_value,
    if(sensor_value > mean_value, 'high', 'low') AS direction
FROM {sql.unpivot_sensors("messages")} JOIN model_scaler USING (sensor)
WHERE NOT isnan(sensor_value) AND abs(sensor_value - mean_value) > 4 * std_dev
"""


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "telemetry_messages", spread=True)


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "prediction_log")


def _create_stream_locations(spark: SparkSession, job_name: str) -> tuple[str, str]:
    """Return unique output and checkpoint paths for a streaming job."""
    run_dir = new_run_folder(spark, job_name)
    return f"{run_dir}/output", f"{run_dir}/checkpoint"
