"""In-memory views of a data directory's tables, used to compute expected results."""

from collections import defaultdict
from functools import cached_property
from statistics import fmean
from types import SimpleNamespace

from tests import brute_force
from tests.helpers import read_rows


def group_by(rows, key_func) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def mean_or_none(values):
    return fmean(values) if (values := list(values)) else None


class InMemoryTables:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.scaler = read_rows(data_dir, "model_scaler")
        trees = read_rows(data_dir, "model_trees")
        self.trees = sorted(trees, key=lambda tree: tree["tree_id"])

    def rows(self, table_name: str) -> list[SimpleNamespace]:
        return [SimpleNamespace(**row) for row in read_rows(self.data_dir, table_name)]

    def predict(self, values) -> int:
        return brute_force.predict(values, self.scaler, self.trees)

    def files(self, table_name: str) -> list[SimpleNamespace]:
        """Return files with ``header``, data ``lines`` and, if readable, ``records`` keyed by column."""
        files = self.rows(table_name)
        for file in files:
            file.header, *file.lines = brute_force.parse_csv_rows(file.file_text) or [
                []
            ]
            file.readable = len(file.header) >= max(map(len, file.lines), default=1)
            padded = (
                line + [""] * len(file.header) for line in file.lines if file.readable
            )
            file.records = [
                dict(reversed(list(zip(file.header, line)))) for line in padded
            ]
        return files

    @cached_property
    def usable(self) -> list[SimpleNamespace]:
        rows = brute_force.usable(read_rows(self.data_dir, "training_readings"))
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def messages(self) -> list[SimpleNamespace]:
        messages = self.rows("telemetry_messages")
        for row in messages:
            *row.values, row.actual, raw_send_time, _ = brute_force.decode(row.payload)
            row.sent_at, row.key = brute_force.parse_send_time(raw_send_time), (
                row.partition_id,
                row.offset_no,
            )
        return messages

    @cached_property
    def scored(self) -> list[SimpleNamespace]:
        scored = [row for row in self.messages if brute_force.is_scorable(row.values)]
        for row in scored:
            row.shares = brute_force.probabilities(row.values, self.scaler, self.trees)
            row.confidence = max(row.shares)
            row.predicted = row.shares.index(row.confidence)
        return scored

    @cached_property
    def labelled(self) -> list[SimpleNamespace]:
        return [row for row in self.scored if row.actual is not None]

    @cached_property
    def log(self) -> list[SimpleNamespace]:
        log = self.rows("prediction_log")
        for row in log:
            row.predicted, row.actual = (
                brute_force.to_class(row.prediction),
                row.classe_real,
            )
            row.sent_at = brute_force.parse_send_time(row.timestamp_envio)
        return log
