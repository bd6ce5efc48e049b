"""Queries on ``prediction_log``, the typed archive of historical predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.times import format_day
from gaugeflow.operators import metrics, monitor
from gaugeflow.operators.archive import missing_batches, find_superseded_writes
from gaugeflow.operators.drift import compare_class_distributions
from gaugeflow.plans import shared_sql as sql
from gaugeflow.plans.inputs import typed_log, read_usable_training
from gaugeflow.sources.tables import read_table

_TIEBREAK = ("log_id",)


def prediction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monitoring KPIs over the full archive: event counts, latest classes and accuracy."""
    return monitor.summarize_kpis(typed_log(spark, data_dir), _TIEBREAK)


PREDICTION_KPIS_SQL = f"""
WITH {sql.LOG_CTES},
latest AS (SELECT * FROM typed_log ORDER BY sent_at DESC NULLS LAST, log_id DESC LIMIT 1)
SELECT count(*) AS events, count(predicted = actual) AS labelled,
    (SELECT predicted FROM latest) AS last_predicted, (SELECT actual FROM latest) AS last_actual,
    avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    {sql.percent_text("accuracy")} AS accuracy_text
FROM typed_log
"""


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per class."""
    return metrics.compute_class_distribution(typed_log(spark, data_dir))


PREDICTED_CLASS_COUNTS_SQL = f"""
WITH {sql.LOG_CTES}
SELECT predicted, count(*) AS events FROM typed_log WHERE predicted IS NOT NULL GROUP BY ALL
"""

_CONFUSION_GRID_CTE = """
grid AS (
    SELECT actual, predicted, count(log_id) AS events
    FROM (SELECT actual, unnest((SELECT list(DISTINCT predicted) FROM labelled_log)) AS predicted
          FROM labelled_log GROUP BY actual)
    LEFT JOIN labelled_log USING (actual, predicted) GROUP BY ALL)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix with one row per true class. It is not necessarily square."""
    return metrics.build_confusion_matrix(typed_log(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {sql.LOG_CTES}, {_CONFUSION_GRID_CTE}
SELECT actual, list(predicted ORDER BY predicted) AS predicted_classes,
    list(events ORDER BY predicted) AS counts
FROM grid GROUP BY actual
"""


def confusion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confusion matrix cell with the colour scale maximum and a high-count flag."""
    return metrics.build_confusion_heatmap(typed_log(spark, data_dir))


CONFUSION_HEATMAP_SQL = f"""
WITH {sql.LOG_CTES}, {_CONFUSION_GRID_CTE}
SELECT *, max(events) OVER () AS max_events, events >= max_events / 2 AS strong FROM grid
"""


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 readings with their predicted and true classes."""
    return monitor.recent_rows(typed_log(spark, data_dir), _TIEBREAK)


RECENT_PREDICTIONS_SQL = f"""
WITH {sql.LOG_CTES}
SELECT CAST(row_number() OVER (ORDER BY sent_at NULLS FIRST, log_id) AS INTEGER) AS seq_no,
    log_id, sent_at, {sql.SENSOR_LIST}, predicted, actual
FROM (SELECT * FROM typed_log ORDER BY sent_at DESC NULLS LAST, log_id DESC LIMIT 50)
"""


def recent_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 ``t_jus_ckp`` temperature readings for the monitor's line chart."""
    return monitor.get_recent_series(typed_log(spark, data_dir), _TIEBREAK)


RECENT_SENSOR_SERIES_SQL = f"""
WITH {sql.LOG_CTES}
SELECT CAST(row_number() OVER (ORDER BY sent_at, log_id) AS INTEGER) AS seq_no,
    log_id, sent_at, t_jus_ckp
FROM (SELECT * FROM typed_log WHERE sent_at IS NOT NULL AND NOT isnan(t_jus_ckp)
      ORDER BY sent_at DESC, log_id DESC LIMIT 300)
"""


def sort_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived prediction a sequence number in send-time order."""
    # The file row index breaks ties between duplicate rows, so they can go to different tasks.
    sort_keys = typed_log(spark, data_dir).select(
        "log_id", "sent_at", "_metadata.row_index"
    )
    numbered = monitor.sort_by_time(sort_keys, [*_TIEBREAK, "row_index"])
    return numbered.select("seq_no", "log_id", "sent_at")


SORT_PREDICTION_LOG_SQL = f"""
WITH {sql.LOG_CTES}
SELECT row_number() OVER (ORDER BY sent_at NULLS FIRST, log_id) AS seq_no, log_id, sent_at
FROM typed_log
"""


def batch_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of batch IDs with no predictions, caused by empty or lost micro-batches."""
    return missing_batches(read_table(spark, data_dir, "prediction_log"))


BATCH_ID_GAPS_SQL = """
SELECT lag(batch_id) OVER by_id + 1 AS first_missing, batch_id - 1 AS last_missing,
    batch_id - first_missing AS missing_batches,
    lag(max(written_at)) OVER by_id AS before_at, min(written_at) AS after_at
FROM prediction_log GROUP BY batch_id WINDOW by_id AS (ORDER BY batch_id)
QUALIFY missing_batches > 0
"""


def rewritten_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch IDs written more than once, e.g. after a retry or a lost checkpoint."""
    return find_superseded_writes(read_table(spark, data_dir, "prediction_log"))


REWRITTEN_BATCHES_SQL = """
SELECT batch_id, count(DISTINCT written_at) AS writes,
    min(written_at) AS first_written_at, max(written_at) AS last_written_at,
    count(*) FILTER (is_last) AS surviving_rows, count(*) FILTER (NOT is_last) AS superseded_rows
FROM (SELECT *, written_at = max(written_at) OVER (PARTITION BY batch_id) AS is_last
      FROM prediction_log)
GROUP BY batch_id HAVING writes > 1
"""


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, plus the overall weighted F1."""
    return metrics.build_classification_report(typed_log(spark, data_dir))


CLASS_PRECISION_RECALL_SQL = f"""
WITH {sql.LOG_CTES},
classes AS (SELECT actual AS class_no FROM labelled_log UNION SELECT predicted FROM labelled_log)
SELECT class_no, count(*) FILTER (actual = class_no) AS actual_rows,
    count(*) FILTER (predicted = class_no) AS predicted_rows,
    count(*) FILTER (actual = class_no AND predicted = class_no) AS hits,
    coalesce(hits / nullif(predicted_rows, 0), 0) AS precision_score,
    coalesce(hits / nullif(actual_rows, 0), 0) AS recall_score,
    2 * hits / (actual_rows + predicted_rows) AS f1,
    sum(f1 * actual_rows) OVER () / sum(actual_rows) OVER () AS weighted_f1
FROM classes, labelled_log GROUP BY class_no
"""


def daily_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1, the training job's metrics, per send date."""
    predictions = typed_log(spark, data_dir).withColumn(
        "sent_day", format_day("sent_at")
    )
    return metrics.summarize_metrics(predictions, ["sent_day"])


DAILY_ACCURACY_F1_SQL = f"""
WITH {sql.LOG_CTES},
dated AS (
    SELECT *, coalesce(strftime(sent_at, '%Y-%m-%d'), 'unknown') AS sent_day,
        CAST(predicted = actual AS INTEGER) AS hit
    FROM typed_log),
class_scores AS (
    SELECT sent_day, actual, 2 * sum(hit) / (count(hit) + (
        SELECT count(hit) FROM dated AS other
        WHERE other.sent_day = dated.sent_day AND other.predicted = dated.actual)) AS f1
    FROM dated GROUP BY sent_day, actual)
SELECT sent_day, count(*) AS events, count(hit) AS labelled, avg(hit) AS accuracy,
    avg(f1) FILTER (hit IS NOT NULL) AS weighted_f1
FROM dated LEFT JOIN class_scores USING (sent_day, actual) GROUP BY sent_day
"""


def rolling_batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's rolling 50-batch accuracy as of each micro-batch."""
    return monitor.compute_rolling_accuracy(typed_log(spark, data_dir))


ROLLING_BATCH_ACCURACY_SQL = f"""
WITH {sql.LOG_CTES}
SELECT batch_id, CAST(count(*) OVER recent AS INTEGER) AS batches,
    CAST(sum(count(*)) OVER recent AS BIGINT) AS events,
    CAST(sum(count(predicted = actual)) OVER recent AS BIGINT) AS labelled,
    sum(count(*) FILTER (predicted = actual)) OVER recent / nullif(labelled, 0) AS accuracy
FROM typed_log GROUP BY batch_id WINDOW recent AS (ORDER BY batch_id ROWS 49 PRECEDING)
"""


def hourly_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's full history to hourly aggregates for long-range charts."""
    return monitor.aggregate_hourly_series(typed_log(spark, data_dir), "log_id")


HOURLY_SENSOR_SERIES_SQL = f"""
WITH {sql.LOG_CTES}
SELECT date_trunc('hour', sent_at) AS hour_start, sensor, count(*) AS points,
    min(sensor_value) AS min_value, avg(sensor_value) AS mean_value, max(sensor_value) AS max_value,
    last(sensor_value ORDER BY sent_at, log_id) AS latest_value
FROM {sql.unpivot_sensors("typed_log")}
WHERE sent_at IS NOT NULL AND isfinite(sensor_value) GROUP BY ALL
"""


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 with 95% confidence intervals from 200 seeded resamples."""
    return metrics.compute_bootstrap_intervals(typed_log(spark, data_dir))


def class_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's predicted class distribution with the training label distribution."""
    written_day = F.col("written_at").cast("date")
    predictions = typed_log(spark, data_dir).withColumn("written_day", written_day)
    return compare_class_distributions(
        read_usable_training(spark, data_dir), predictions, "written_day"
    )


CLASS_MIX_DRIFT_SQL = f"""
WITH {sql.LOG_CTES}, {sql.READINGS_CTES},
trained AS (
    SELECT label AS class_no, count(*) / sum(count(*)) OVER () AS label_share
    FROM usable GROUP BY label),
live AS (
    SELECT CAST(written_at AS DATE) AS written_day, predicted AS class_no, count(*) AS n
    FROM typed_log WHERE predicted IS NOT NULL GROUP BY ALL),
mixes AS (
    SELECT written_day, class_no, coalesce(n, 0) AS events,
        events / sum(n) OVER (PARTITION BY written_day) AS live_share,
        coalesce(label_share, 0) AS training_share
    FROM (SELECT * FROM (SELECT DISTINCT written_day FROM live), trained)
    FULL JOIN live USING (written_day, class_no))
SELECT *, sum(abs(live_share - training_share)) OVER (PARTITION BY written_day) / 2 AS day_distance
FROM mixes
"""
