"""Scoring and evaluation queries for the deployed model (``model_scaler`` and ``model_trees``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.score import backfill_scores
from gaugeflow.model import diagnostics
from gaugeflow.model.explaining import with_explanations
from gaugeflow.model.scoring import classify_labelled, with_scores
from gaugeflow.model.store import load_model
from gaugeflow.operators.messages import parse_scorable_readings
from gaugeflow.operators.metrics import compute_fault_errors
from gaugeflow.operators.prepare import drop_unscorable
from gaugeflow.operators.profile import deduplicate_well_readings
from gaugeflow.plans import shared_sql as sql
from gaugeflow.plans.inputs import (
    labelled_messages,
    read_raw_messages,
    typed_log,
    read_usable_training,
)
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.session import new_run_folder

_SCORED_LABELLED_CTES = (
    f"WITH RECURSIVE {sql.MESSAGES_CTES}, {sql.scored('labelled_messages')}"
)


def backfill_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic's scores into a table by day, including probabilities the stream drops."""
    return backfill_scores(
        read_raw_messages(spark, data_dir), data_dir, new_run_folder(spark, "scores")
    )


BACKFILL_MESSAGE_SCORES_SQL = f"""
WITH RECURSIVE {sql.MESSAGES_CTES}, {sql.scored("scorable_messages")}
SELECT partition_id, offset_no, arrival_day, predicted, confidence, fault_probability FROM scored
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's contribution to the prediction for every scorable message."""
    readings = parse_scorable_readings(read_raw_messages(spark, data_dir)).select(
        *MESSAGE_KEY, *SENSORS
    )
    return with_explanations(readings, load_model(spark, data_dir)).drop(*SENSORS)


def rescore_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive and compare the deployed model with the retired model that wrote it."""
    predictions = drop_unscorable(typed_log(spark, data_dir, spread=True))
    return diagnostics.compare_with_logged(predictions, load_model(spark, data_dir))


RESCORE_PREDICTION_LOG_SQL = f"""
WITH RECURSIVE {sql.LOG_CTES},
logged AS (
    SELECT {sql.SENSOR_LIST}, predicted AS old_class, actual
    FROM typed_log WHERE predicted IS NOT NULL AND {sql.ALL_PRESENT}),
{sql.scored("logged")}
SELECT old_class, predicted AS new_class, count(*) AS events, count(actual) AS labelled,
    count(*) FILTER (old_class = actual) AS old_correct,
    count(*) FILTER (predicted = actual) AS new_correct
FROM scored GROUP BY ALL
"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with observed accuracy across ten confidence bins."""
    return diagnostics.calibration(_score_labelled_messages(spark, data_dir))


CONFIDENCE_CALIBRATION_SQL = f"""
{_SCORED_LABELLED_CTES}
SELECT CAST(least(floor(round(10 * confidence, 9)), 9) AS INTEGER) AS band, count(*) AS messages,
    avg(confidence) AS mean_confidence, avg(CAST(predicted = actual AS INTEGER)) AS accuracy,
    avg(-ln(greatest(if(actual >= 0, probability[actual::BIGINT + 1], 0), 1e-15))) AS log_loss
FROM scored GROUP BY ALL
"""


def class_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class."""
    forest = load_model(spark, data_dir)
    scored = with_scores(labelled_messages(spark, data_dir), forest)
    return diagnostics.one_vs_rest_auc(scored, forest.class_count)


CLASS_ROC_AUC_SQL = f"""
{_SCORED_LABELLED_CTES},
ranked AS (
    SELECT class_no, actual = class_no AS positive,
        rank() OVER (PARTITION BY class_no ORDER BY level)
            + (count(*) OVER (PARTITION BY class_no, level) - 1) / 2 AS mid_rank
    FROM (SELECT actual, unnest(range(10)) AS class_no, round(unnest(probability), 9) AS level
          FROM scored))
SELECT CAST(class_no AS INTEGER) AS class_no,
    count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM range(10) AS classes(class_no) LEFT JOIN ranked USING (class_no) GROUP BY class_no
"""


def alarm_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false alarms and missed faults at alarm thresholds from 5% to 95%."""
    return diagnostics.sweep_alarm_thresholds(_score_labelled_messages(spark, data_dir))


ALARM_THRESHOLD_SWEEP_SQL = f"""
{_SCORED_LABELLED_CTES},
judged AS (
    SELECT pct, actual <> 0 AS fault, round(fault_probability, 9) >= pct / 100 AS alarm
    FROM range(5, 100, 5) AS thresholds(pct) LEFT JOIN scored ON true)
SELECT CAST(pct AS INTEGER) AS threshold_pct, count(*) FILTER (fault AND alarm) AS true_alarms,
    count(*) FILTER (alarm AND NOT fault) AS false_alarms,
    count(*) FILTER (fault AND NOT alarm) AS missed_faults,
    true_alarms / nullif(true_alarms + false_alarms, 0) AS precision_score,
    true_alarms / nullif(true_alarms + missed_faults, 0) AS recall_score
FROM judged GROUP BY pct
"""


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-confidence misclassifications per true class."""
    return diagnostics.most_confident_errors(
        _score_labelled_messages(spark, data_dir), MESSAGE_KEY
    )


CONFIDENT_MISTAKES_SQL = f"""
{_SCORED_LABELLED_CTES}
SELECT actual, CAST(row_number() OVER (PARTITION BY actual
        ORDER BY round(confidence, 9) DESC, partition_id, offset_no) AS INTEGER) AS rank_no,
    partition_id, offset_no, predicted, confidence
FROM scored WHERE predicted <> actual QUALIFY rank_no <= 20
"""


def sensor_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy loss when each sensor in turn is imputed with its training mean."""
    forest = load_model(spark, data_dir)
    return diagnostics.outage_impact(labelled_messages(spark, data_dir), forest)


_IMPUTED_SENSORS = ", ".join(
    f"if(sensor = '{s}', mean_value, {s}) AS {s}" for s in SENSORS
)
SENSOR_OUTAGE_IMPACT_SQL = f"""
WITH RECURSIVE {sql.MESSAGES_CTES},
scenarios AS (
    SELECT partition_id, offset_no, actual, sensor AS lost, {_IMPUTED_SENSORS}
    FROM labelled_messages,
        (SELECT sensor, mean_value FROM model_scaler UNION ALL SELECT 'none', 0)),
{sql.scored("scenarios")}
SELECT outage.lost AS sensor, count(*) AS messages,
    count(*) FILTER (outage.predicted <> base.predicted) AS changed,
    avg(CAST(base.predicted = base.actual AS INTEGER)) AS base_accuracy,
    avg(CAST(outage.predicted = base.actual AS INTEGER)) AS outage_accuracy
FROM scored AS base JOIN scored AS outage USING (partition_id, offset_no)
WHERE base.lost = 'none' AND outage.lost <> 'none' GROUP BY ALL
"""


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy with the first 10, 20, ... 120 trees, to weigh against scoring cost."""
    return diagnostics.accuracy_by_tree_count(
        labelled_messages(spark, data_dir), load_model(spark, data_dir)
    )


FOREST_SIZE_CURVE_SQL = f"""
{_SCORED_LABELLED_CTES},
tens AS (
    SELECT tree_id, (row_number() OVER (ORDER BY tree_id) + 9) // 10 * 10 AS trees
    FROM model_trees),
partial AS (
    SELECT case_no, class_no, trees,
        sum(sum(share)) OVER (PARTITION BY case_no, class_no ORDER BY trees) / trees AS mean_share
    FROM votes JOIN tens USING (tree_id) GROUP BY case_no, class_no, trees),
picks AS (
    SELECT case_no, trees, min(class_no) AS picked
    FROM (SELECT * FROM partial
          QUALIFY mean_share >= max(mean_share) OVER (PARTITION BY case_no, trees) - 1e-9)
    GROUP BY ALL)
SELECT CAST(trees AS INTEGER) AS trees, count(*) AS messages,
    avg(CAST(picked = actual AS INTEGER)) AS accuracy,
    avg(CAST(picked = by_all AS INTEGER)) AS agreement
FROM (SELECT *, arg_max(picked, trees) OVER (PARTITION BY case_no) AS by_all FROM picks)
JOIN cases USING (case_no) GROUP BY ALL
"""


def well_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, false alarms and missed faults on each well's labelled readings."""
    readings = read_usable_training(spark, data_dir, spread=True).filter(
        F.col("well_id").isNotNull()
    )
    return compute_fault_errors(
        classify_labelled(readings, load_model(spark, data_dir)), ["well_id"]
    )


WELL_ACCURACY_SQL = f"""
WITH RECURSIVE {sql.READINGS_CTES}, {sql.scored("usable")}
SELECT well_id, count(*) AS readings, avg(CAST(predicted = label AS INTEGER)) AS accuracy,
    count(*) FILTER (label = 0 AND predicted <> 0) AS false_alarms,
    count(*) FILTER (label <> 0 AND predicted = 0) AS missed_faults
FROM scored WHERE well_id IS NOT NULL GROUP BY ALL
"""


def fault_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time to the first correct prediction in each labelled fault episode."""
    readings = deduplicate_well_readings(
        read_usable_training(spark, data_dir), [*SENSORS, "label"]
    )
    return diagnostics.detection_delays(readings, load_model(spark, data_dir))


FAULT_DETECTION_DELAY_SQL = f"""
WITH RECURSIVE {sql.READINGS_CTES},
timeline AS (
    SELECT * FROM usable WHERE well_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY well_id, measured_at ORDER BY reading_id DESC) = 1),
{sql.scored("timeline")}, {sql.runs("scored", "well_id", "label", "measured_at")}
SELECT well_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, label,
    count(*) AS readings,
    epoch(min(measured_at) FILTER (predicted = label) - min(measured_at)) AS delay_seconds
FROM in_runs WHERE label <> 0 GROUP BY well_id, label, run_no
"""


def _score_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_scores(labelled_messages(spark, data_dir), load_model(spark, data_dir))
