"""Row-by-row reference implementations of the history file and prediction archive reports."""

import re
from datetime import datetime
from itertools import pairwise
from statistics import fmean

from gaugeflow.schema import HISTORY_HEADER, SENSORS
from tests.brute_force import is_finite, number, parse_send_time, to_class, weighted_f1
from tests.row_by_row.tables import group_by, mean_or_none


def _batch_files(tables):
    files = tables.files("history_files")
    paths = {file.file_path for file in files}
    for file in files:
        if re.fullmatch(r"batch_[^/]*/part-[^/]*\.csv", file.file_path):
            file.folder = file.file_path.split("/")[0]
            digits = file.folder.removeprefix("batch_")
            file.batch_id = (
                int(digits) if digits.isdigit() and len(digits) <= 18 else None
            )
            file.finished = f"{file.folder}/_SUCCESS" in paths
            if "_temporary" not in file.file_path:
                yield file


def _latest_batches(tables):
    files = [file for file in _batch_files(tables) if file.finished and file.file_text]
    batches = group_by(files, lambda file: (file.batch_id, file.folder))
    return {
        key: batches[key]
        for key in sorted(key for key in batches if key[0] is not None)[-50:]
    }


def list_history_files(tables):
    files = sorted(
        _batch_files(tables), key=lambda file: (file.modified_at, file.file_path)
    )
    for rank, file in enumerate(reversed(files), 1):
        size_bytes = len(file.file_text.encode())
        yield file.file_path, file.batch_id, file.modified_at, size_bytes, rank, rank <= 50


def newest_complete_batches(tables):
    for (batch_id, folder), files in _latest_batches(tables).items():
        yield folder, batch_id, len(files), sum(len(file.records) for file in files)


def monitor_finished_batches(tables):
    batches = _latest_batches(tables)
    files = [file for batch_files in batches.values() for file in batch_files]
    rows = sorted(
        (
            (
                parse_send_time(record.get("timestamp_envio")) or datetime.min,
                file.file_path,
                line_no,
            ),
            [
                to_class(number(record.get(name)))
                for name in ("prediction", "classe_real")
            ],
        )
        for file in files
        for line_no, record in enumerate(file.records)
    )
    readable_count = sum(file.readable for file in files)
    accuracy = mean_or_none(pair[0] == pair[1] for _, pair in rows if None not in pair)
    batch_stats = len(batches), min(batches)[0], max(batches)[0]
    yield *batch_stats, readable_count, len(files) - readable_count, len(rows), *rows[
        -1
    ][1], accuracy


def audit_history_files(tables):
    for file in _batch_files(tables):
        problems = {
            "empty": not file.header,
            "ragged": not file.readable,
            "no_rows": not file.lines,
            "missing_column": not set(HISTORY_HEADER) <= set(file.header),
            "short_line": any(len(line) < len(file.header) for line in file.lines),
            "unfinished": not file.finished,
        }
        if problem := next(filter(problems.get, problems), None):
            yield file.file_path, problem, len(file.lines)


def _write_times_by_batch(tables):
    batches = group_by(tables.log, lambda row: row.batch_id)
    return [
        (batch_id, sorted(row.written_at for row in batches[batch_id]))
        for batch_id in sorted(batches)
    ]


def batch_id_gaps(tables):
    for (prev_id, prev_times), (next_id, next_times) in pairwise(
        _write_times_by_batch(tables)
    ):
        if next_id - prev_id > 1:
            yield prev_id + 1, next_id - 1, next_id - prev_id - 1, prev_times[
                -1
            ], next_times[0]


def rewritten_batches(tables):
    for batch_id, times in _write_times_by_batch(tables):
        if (latest_count := times.count(times[-1])) < len(times):
            yield batch_id, len(set(times)), times[0], times[-1], latest_count, len(
                times
            ) - latest_count


def _label_prediction_pairs(rows):
    return [
        (row.actual, row.predicted)
        for row in rows
        if None not in (row.actual, row.predicted)
    ]


def class_precision_recall(tables):
    pairs = _label_prediction_pairs(tables.log)
    actual, predicted = zip(*pairs)
    for label in {*actual, *predicted}:
        support = actual.count(label)
        predicted_count = predicted.count(label)
        tp = pairs.count((label, label))
        scores = (
            tp / (predicted_count or 1),
            tp / (support or 1),
            2 * tp / (support + predicted_count),
        )
        yield label, support, predicted_count, tp, *scores, weighted_f1(pairs)


def rolling_batch_accuracy(tables):
    batch_ids = sorted({row.batch_id for row in tables.log})
    for i, batch_id in enumerate(batch_ids):
        window = batch_ids[: i + 1][-50:]
        rows = [row for row in tables.log if row.batch_id in window]
        is_correct = [
            actual == predicted for actual, predicted in _label_prediction_pairs(rows)
        ]
        yield batch_id, len(window), len(rows), len(is_correct), mean_or_none(
            is_correct
        )


def hourly_sensor_series(tables):
    sorted_rows = sorted(
        (row for row in tables.log if row.sent_at), key=lambda r: (r.sent_at, r.log_id)
    )
    for hour, rows in group_by(
        sorted_rows, lambda row: row.sent_at.replace(minute=0, second=0)
    ).items():
        for sensor in SENSORS:
            if values := list(
                filter(is_finite, (getattr(row, sensor) for row in rows))
            ):
                yield hour, sensor, len(values), min(values), fmean(values), max(
                    values
                ), values[-1]
