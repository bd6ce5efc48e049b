"""Row-by-row reference implementations of the reports on the deployed model."""

import math
from itertools import product
from statistics import fmean

from gaugeflow.schema import SENSORS
from tests import brute_force
from tests.row_by_row.tables import group_by, mean_or_none


def rescore_prediction_log(tables):
    rescored = [
        (row.predicted, tables.predict(values), row.actual)
        for row in tables.log
        if brute_force.is_scorable(
            values := [getattr(row, sensor) for sensor in SENSORS]
        )
        and row.predicted is not None
    ]
    for (old_class, new_class), rows in group_by(rescored, lambda row: row[:2]).items():
        labels = [actual for *_, actual in rows if actual is not None]
        yield old_class, new_class, len(rows), len(labels), labels.count(
            old_class
        ), labels.count(new_class)


def confidence_calibration(tables):
    bins = group_by(
        tables.labelled, lambda row: min(int(round(10 * row.confidence, 9)), 9)
    )
    for bin_index, rows in bins.items():
        true_class_probs = [
            dict(enumerate(row.shares)).get(row.actual, 0) for row in rows
        ]
        accuracy = fmean(row.predicted == row.actual for row in rows)
        log_loss = fmean(-math.log(max(prob, 1e-15)) for prob in true_class_probs)
        yield bin_index, len(rows), fmean(
            row.confidence for row in rows
        ), accuracy, log_loss


def class_roc_auc(tables):
    for label in range(10):
        scores = [
            (row.actual == label, round(row.shares[label], 9))
            for row in tables.labelled
        ]
        positives, negatives = (
            [prob for is_positive, prob in scores if is_positive == target]
            for target in (1, 0)
        )
        pair_scores = (
            (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
        )
        yield label, len(positives), len(negatives), mean_or_none(pair_scores)


def alarm_threshold_sweep(tables):
    samples = [
        (row.actual != 0, round(sum(row.shares[1:]), 9)) for row in tables.labelled
    ]
    for threshold_pct in range(5, 100, 5):
        alarm_correct = [
            is_fault for is_fault, prob in samples if prob >= threshold_pct / 100
        ]
        fault_detected = [
            prob >= threshold_pct / 100 for is_fault, prob in samples if is_fault
        ]
        counts = (
            alarm_correct.count(True),
            alarm_correct.count(False),
            fault_detected.count(False),
        )
        yield threshold_pct, *counts, mean_or_none(alarm_correct), mean_or_none(
            fault_detected
        )


def confident_mistakes(tables):
    misclassified = [row for row in tables.labelled if row.predicted != row.actual]
    misclassified.sort(key=lambda row: (-round(row.confidence, 9), row.key))
    for actual, rows in group_by(misclassified, lambda row: row.actual).items():
        for rank, row in enumerate(rows[:20], 1):
            yield actual, rank, *row.key, row.predicted, row.confidence


def sensor_outage_impact(tables):
    rows = tables.labelled
    for scaler_row in tables.scaler:
        feature_no, mean = scaler_row["feature_no"], scaler_row["mean_value"]
        outage_preds = [
            tables.predict(dict(enumerate(row.values)) | {feature_no: mean})
            for row in rows
        ]
        changed_count = sum(
            pred != row.predicted for pred, row in zip(outage_preds, rows)
        )
        baseline_accuracy = fmean(row.predicted == row.actual for row in rows)
        outage_accuracy = fmean(
            pred == row.actual for pred, row in zip(outage_preds, rows)
        )
        yield SENSORS[feature_no], len(
            rows
        ), changed_count, baseline_accuracy, outage_accuracy


def forest_size_curve(tables):
    def predict_with_first_trees(num_trees):
        for row in tables.labelled:
            probs = brute_force.probabilities(
                row.values, tables.scaler, tables.trees[:num_trees]
            )
            yield [prob >= max(probs) - 1e-9 for prob in probs].index(True)

    preds_by_size = {
        num_trees: list(predict_with_first_trees(num_trees))
        for num_trees in range(10, 121, 10)
    }
    for num_trees, preds in preds_by_size.items():
        accuracy = fmean(
            pred == row.actual for pred, row in zip(preds, tables.labelled)
        )
        yield num_trees, len(preds), accuracy, fmean(
            a == b for a, b in zip(preds, preds_by_size[120])
        )


def well_accuracy(tables):
    for well_id, rows in group_by(tables.usable, lambda row: row.well_id).items():
        if well_id is not None:
            pairs = [(row.label, tables.predict(row.values)) for row in rows]
            fault_flags = [(label != 0, predicted != 0) for label, predicted in pairs]
            accuracy = fmean(label == predicted for label, predicted in pairs)
            yield well_id, len(rows), accuracy, fault_flags.count(
                (0, 1)
            ), fault_flags.count((1, 0))


def fault_detection_delay(tables):
    sorted_rows = sorted(tables.usable, key=lambda row: row.reading_id)
    latest_by_key = {(row.well_id, row.measured_at): row for row in sorted_rows}
    runs, prev_row = [], None
    for row in (
        latest_by_key[key]
        for key in sorted(key for key in latest_by_key if None not in key)
    ):
        same_well_and_label = prev_row and (prev_row.well_id, prev_row.label) == (
            row.well_id,
            row.label,
        )
        if (
            not same_well_and_label
            or (row.measured_at - prev_row.measured_at).total_seconds() > 60
        ):
            runs.append([])
        runs[-1].append(prev_row := row)
    for run in (run for run in runs if run[0].label != 0):
        start, label = run[0].measured_at, run[0].label
        detection_times = (
            row.measured_at for row in run if tables.predict(row.values) == label
        )
        delay = next(
            ((detected_at - start).total_seconds() for detected_at in detection_times),
            None,
        )
        yield run[0].well_id, start, run[-1].measured_at, label, len(run), delay


def explain_predictions(tables):
    for row in tables.scored:
        contributions, root_probs = [0.0] * len(SENSORS), []
        for path in brute_force.trace_decision_paths(
            row.values, tables.scaler, tables.trees
        ):
            probs = [
                brute_force.class_probabilities(node)[row.predicted] for node in path
            ]
            root_probs.append(probs[0])
            for parent, parent_prob, child_prob in zip(path, probs, probs[1:]):
                contributions[parent["feature_no"]] += (child_prob - parent_prob) / len(
                    tables.trees
                )
        top_sensor = max(
            SENSORS, key=lambda sensor: round(contributions[SENSORS.index(sensor)], 9)
        )
        yield *row.key, row.predicted, row.confidence, fmean(
            root_probs
        ), *contributions, top_sensor
