"""Row-by-row reference implementations of the training data, feed and CSV export reports."""

import math
import re
from collections import Counter
from itertools import combinations
from statistics import correlation, fmean, stdev

from gaugeflow.schema import SENSOR_TAGS, SENSORS
from tests.brute_force import is_finite, is_scorable, number, parse_send_time, to_class
from tests.row_by_row.tables import group_by


def training_sensor_profile(tables):
    for sensor in SENSORS:
        values = [getattr(row, sensor) for row in tables.rows("training_readings")]
        finite = list(filter(is_finite, values))
        nan_count = sum(value != value for value in values)
        inf_count = values.count(math.inf) + values.count(-math.inf)
        counts = values.count(None), nan_count, inf_count, len(finite), finite.count(0)
        yield sensor, *counts, min(finite), max(finite), fmean(finite), stdev(finite)


def cleaning_loss_by_class(tables):
    rows_by_label = group_by(
        tables.rows("training_readings"), lambda row: to_class(row.classe)
    )
    valid_counts = Counter(
        label
        for label, rows in rows_by_label.items()
        for row in rows
        if label is not None
        and is_scorable([getattr(row, sensor) for sensor in SENSORS])
    )
    for label, rows in rows_by_label.items():
        valid_count = valid_counts[label]
        yield str(label).lower(), len(rows), valid_count, len(
            rows
        ) - valid_count, valid_count / valid_counts.total()


def sensor_correlations(tables):
    for label, rows in group_by(tables.usable, lambda row: row.label).items():
        for pair in combinations(SENSORS, 2):
            columns = [[getattr(row, sensor) for row in rows] for sensor in pair]
            has_variance = all(len(set(column)) > 1 for column in columns)
            yield label, *pair, len(rows), (
                correlation(*columns) if has_variance else None
            )


def sensor_drift(tables):
    def compute_bin_proportions(values, edges):
        bin_counts = Counter(sum(edge < value for edge in edges) for value in values)
        return [(bin_counts[i] + 0.5) / (len(values) + 5) for i in range(10)]

    readings = tables.rows("training_readings")
    for feature_no, sensor in enumerate(SENSORS):
        training = sorted(filter(is_finite, (getattr(row, sensor) for row in readings)))
        edges = [training[math.ceil(k * len(training) / 10) - 1] for k in range(1, 10)]
        for day, rows in group_by(
            tables.messages, lambda row: row.appended_at.date()
        ).items():
            if live := [
                row.values[feature_no]
                for row in rows
                if is_finite(row.values[feature_no])
            ]:
                pairs = zip(
                    compute_bin_proportions(live, edges),
                    compute_bin_proportions(training, edges),
                )
                yield day, sensor, len(live), sum(
                    (a - b) * math.log(a / b) for a, b in pairs
                )


def class_mix_drift(tables):
    training = Counter(row.label for row in tables.usable)
    scored_rows = [row for row in tables.log if row.predicted is not None]
    for day, rows in group_by(scored_rows, lambda row: row.written_at.date()).items():
        live = Counter(row.predicted for row in rows)
        proportions = {
            c: (live[c] / len(rows), training[c] / training.total())
            for c in live | training
        }
        total_variation = sum(abs(a - b) for a, b in proportions.values()) / 2
        yield from (
            (day, c, live[c], *pair, total_variation) for c, pair in proportions.items()
        )


def out_of_order_messages(tables):
    sorted_messages = sorted(tables.messages, key=lambda row: row.key)
    for partition_id, rows in group_by(
        sorted_messages, lambda row: row.partition_id
    ).items():
        times = [row.sent_at for row in rows if row.sent_at]
        lateness = [
            (max(times[: i + 1]) - sent_at).total_seconds()
            for i, sent_at in enumerate(times)
        ]
        late_counts = [
            sum(seconds > threshold for seconds in lateness) for threshold in (0, 600)
        ]
        yield partition_id, len(rows), len(times), *late_counts, int(
            max(lateness, default=0)
        )


def diagnose_csv_exports(tables):
    for file in tables.files("replay_files"):
        if not file.readable or not set(SENSOR_TAGS) <= set(file.header):
            yield file.file_path, (
                "missing_sensor" if file.readable else "unreadable"
            ), *[None] * 6
            continue
        readings = (
            [number(record[tag]) for tag in SENSOR_TAGS] for record in file.records
        )
        predictions = {
            line_no: tables.predict(row)
            for line_no, row in enumerate(readings, 1)
            if is_scorable(row)
        }
        faults = [predicted for predicted in predictions.values() if predicted]
        top_fault = max(sorted(faults), key=faults.count, default=None)
        top_fault_lines = [
            line_no
            for line_no, predicted in predictions.items()
            if predicted == top_fault
        ]
        counts = len(file.lines), len(predictions), len(faults)
        yield file.file_path, "scored", *counts, top_fault, len(top_fault_lines), min(
            top_fault_lines, default=None
        )


def load_typed_exports(tables):
    def parse_integer(text, bits):
        is_integer = re.fullmatch("[+-]?[0-9]+", text.strip(" "))
        return int(text) if is_integer and -(2**bits) <= int(text) < 2**bits else None

    type_specs = (
        ("int", 0, lambda text: parse_integer(text, 31)),
        ("bigint", 0, lambda text: parse_integer(text, 63)),
        ("double", 1, number),
        ("timestamp", 2, lambda text: parse_send_time(text.strip(" "))),
        ("string", 3, str),
    )
    cells = [
        (file.file_path, line_no, column_name, text)
        for file in tables.files("replay_files")
        for line_no, record in enumerate(file.records, 1)
        for column_name, text in record.items()
        if column_name and text
    ]
    for column in group_by(cells, lambda cell: cell[2]).values():
        compatible_types = (
            spec
            for spec in type_specs
            if all(spec[2](cell[3]) is not None for cell in column)
        )
        type_name, value_index, parse = next(compatible_types)
        for *key, text in column:
            yield *key, type_name, *(
                parse(text) if i == value_index else None for i in range(4)
            )
