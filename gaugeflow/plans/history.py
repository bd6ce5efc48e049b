"""Queries on the scoring job's output directory, exposed as the ``history_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.jobs.archive import merge_history, restore_history
from gaugeflow.jobs.monitor import start_monitor_stream, monitor_history, refresh_panels
from gaugeflow.operators import history
from gaugeflow.operators.monitor import parse_predictions
from gaugeflow.plans import shared_sql as sql
from gaugeflow.schema import HISTORY_HEADER, SENSORS
from gaugeflow.session import new_run_folder
from gaugeflow.sources.files import FileTable
from gaugeflow.sources.tables import read_table, stream_table, table_path
from gaugeflow.streaming import compaction

_BATCH_ID = r"TRY_CAST(regexp_extract(file_path, '^batch_(\d{1,18})/', 1) AS BIGINT)"
_HISTORY_CTES = f"""
batch_files AS (SELECT * FROM history_files WHERE {sql.IS_BATCH_FILE}),
{sql.csv_files("batch_files")},
finished AS (
    SELECT split_part(file_path, '/', 1) AS folder FROM history_files
    WHERE file_path = split_part(file_path, '/', 1) || '/_SUCCESS'),
history_cells AS (
    SELECT file_path, folder, line_no, {sql.text_cell("timestamp_envio")} AS timestamp_envio,
        {sql.SENSOR_CELLS}, {sql.number_cell("prediction")} AS prediction,
        {sql.number_cell("classe_real")} AS classe_real
    FROM csv_lines),
history AS (
    SELECT *, {sql.send_time("timestamp_envio")} AS sent_at,
        {sql.to_class("prediction")} AS predicted, {sql.to_class("classe_real")} AS actual
    FROM history_cells)"""


def list_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prediction files from newest to oldest and flag the 50 that the monitor reads."""
    return history.list_batch_files(_open_history_files(spark, data_dir).listing())


LIST_HISTORY_FILES_SQL = f"""
SELECT file_path, {_BATCH_ID} AS batch_id, modified_at, strlen(file_text) AS size_bytes,
    row_number() OVER (ORDER BY modified_at DESC, file_path DESC) AS age_rank,
    age_rank <= 50 AS monitored
FROM history_files WHERE {sql.IS_BATCH_FILE}
"""


def newest_complete_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest batches by ID, skipping uncommitted ones to avoid partial reads."""
    files = _open_history_files(spark, data_dir)
    return history.compute_recent_batch_sizes(files.listing(), files.lines())


NEWEST_COMPLETE_BATCHES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT folder, {_BATCH_ID} AS batch_id, count(*) AS files,
    CAST(sum(if(unreadable IS NULL, data_lines, 0)) AS BIGINT) AS events
FROM csv_files SEMI JOIN finished USING (folder)
WHERE file_text <> '' AND batch_id IS NOT NULL
GROUP BY ALL ORDER BY batch_id DESC, folder DESC LIMIT 50
"""


def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history as one typed table, aligning differing file schemas by column name."""
    predictions_df = parse_predictions(
        history.read_history(_open_history_files(spark, data_dir).lines())
    )
    return predictions_df.select(
        *history.LINE_ORDER, "sent_at", *SENSORS, "predicted", "actual"
    )


READ_HISTORY_FILES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT file_path, line_no, sent_at, {sql.SENSOR_LIST}, predicted, actual FROM history
"""


def audit_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prediction files that a reader would skip or only partially parse."""
    files = _open_history_files(spark, data_dir)
    return history.audit_files(files.listing(), files.lines())


AUDIT_HISTORY_FILES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT file_path, coalesce(unreadable, CASE
        WHEN data_lines = 0 THEN 'no_rows'
        WHEN NOT list_has_all(header, {list(HISTORY_HEADER)}) THEN 'missing_column'
        WHEN list_min([len(fields) FOR fields IN parsed]) < len(header) THEN 'short_line'
        WHEN folder NOT IN (SELECT folder FROM finished) THEN 'unfinished' END) AS problem,
    data_lines
FROM csv_files WHERE problem IS NOT NULL
"""


def monitor_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables from the 50 latest files and return the KPIs."""
    output_dir = new_run_folder(spark, "monitor")
    return monitor_history(spark, table_path(data_dir, "history_files"), output_dir)


MONITOR_RECENT_HISTORY_SQL = f"""
WITH {_HISTORY_CTES},
newest AS (SELECT * FROM csv_files ORDER BY modified_at DESC, file_path DESC LIMIT 50),
recent AS (SELECT * FROM history SEMI JOIN newest USING (file_path)),
latest AS (
    SELECT * FROM recent ORDER BY sent_at DESC NULLS LAST, file_path DESC, line_no DESC LIMIT 1)
SELECT (SELECT count(*) - count(unreadable) FROM newest) AS files_read,
    (SELECT count(unreadable) FROM newest) AS files_skipped, count(*) AS events,
    (SELECT predicted FROM latest) AS last_predicted, (SELECT actual FROM latest) AS last_actual,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    {sql.percent_text("accuracy")} AS accuracy_text
FROM recent
"""


def monitor_recent_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the class count, heatmap, latest row and sensor panels from the 50 latest files."""
    output_dir = new_run_folder(spark, "monitor")
    return refresh_panels(spark, table_path(data_dir, "history_files"), output_dir)


def monitor_finished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard KPIs over the 50 latest committed batches as files arrive."""
    run_dir = new_run_folder(spark, "monitor")
    files_df = stream_table(spark, data_dir, "history_files")
    job = start_monitor_stream(files_df, f"{run_dir}/page", f"{run_dir}/checkpoint")
    return job.catch_up().drop("accuracy_text")


def write_prediction_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest write of each archived batch to its directory and read the result back."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return restore_history(log_df, new_run_folder(spark, "history"))


WRITE_PREDICTION_BATCHES_SQL = f"""
SELECT batch_id, log_id, nullif(timestamp_envio, '') AS timestamp_envio, {sql.SENSOR_LIST},
    prediction, classe_real
FROM prediction_log QUALIFY written_at = max(written_at) OVER (PARTITION BY batch_id)
"""


def merge_history_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert committed batches into a copy of the archive and report each batch's outcome."""
    source_paths = (
        table_path(data_dir, name) for name in ("prediction_log", "history_files")
    )
    return merge_history(
        spark, *source_paths, f"{new_run_folder(spark, 'merge')}/archive"
    )


MERGE_HISTORY_INTO_LOG_SQL = f"""
WITH {_HISTORY_CTES},
sides AS (
    SELECT batch_id, arrived, count(*) AS events,
        count(*) FILTER (isfinite(prediction) AND trunc(prediction) = trunc(classe_real)) AS correct
    FROM (SELECT batch_id, false AS arrived, prediction, classe_real FROM prediction_log
          UNION ALL
          SELECT {_BATCH_ID}, true, prediction, classe_real
          FROM history SEMI JOIN finished USING (folder))
    WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT batch_id,
    CASE WHEN count(*) = 2 THEN 'replaced' WHEN bool_or(arrived) THEN 'inserted' ELSE 'kept' END
        AS outcome,
    coalesce(max(events) FILTER (NOT arrived), 0) AS events_before,
    last(events ORDER BY arrived) AS events, last(correct ORDER BY arrived) AS correct
FROM sides GROUP BY batch_id
"""


def compact_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stream of small files into a Parquet table by send day; return a daily summary."""
    run_dir = new_run_folder(spark, "compact")
    files_df = stream_table(spark, data_dir, "history_files")
    job = compaction.compact_files(
        files_df, f"{run_dir}/table", f"{run_dir}/checkpoint"
    )
    return compaction.day_summary(job.catch_up())


COMPACT_HISTORY_FILES_SQL = f"""
WITH {_HISTORY_CTES}
SELECT coalesce(strftime(sent_at, '%Y-%m-%d'), 'unknown') AS sent_day, count(*) AS events,
    count(DISTINCT file_path) AS source_files, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM history GROUP BY ALL
"""


def _open_history_files(spark: SparkSession, data_dir: str) -> FileTable:
    return FileTable(read_table(spark, data_dir, "history_files"))
