"""Row-by-row reference implementations of the parsers and the model in plain Python."""

import csv
import json
import math
import re
from datetime import datetime
from hashlib import md5

from gaugeflow.schema import SENSOR_TAGS, SENSORS


def decode(payload: bytes | None) -> tuple:
    """Return five sensor values, the class, the raw send time and an is-JSON-object flag."""
    try:
        body = json.loads(payload.decode())
    except (AttributeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return (None,) * 7 + (False,)

    def parse_sensor_value(value):
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None

    true_class = body.get("classe_real")
    if type(true_class) is not int or not -(2**31) <= true_class < 2**31:
        true_class = None
    sensor_values = [parse_sensor_value(body.get(tag)) for tag in SENSOR_TAGS]
    return (*sensor_values, true_class, body.get("timestamp_envio"), True)


def is_scorable(values) -> bool:
    return all(value is not None and not math.isnan(value) for value in values)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def parse_send_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.strftime("%Y-%m-%d %H:%M:%S") == text else None


def parse_csv_rows(text: str) -> list[list[str]]:
    return [next(csv.reader([line])) for line in re.split("\r?\n", text) if line]


def number(cell: str | None) -> float | None:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity"
    return float(cell) if re.fullmatch(pattern, (cell or "").strip(" ")) else None


def to_class(value: float | None) -> int | None:
    return int(value) if is_finite(value) and -(2**31) <= int(value) < 2**31 else None


def usable(readings: list[dict]) -> list[dict]:
    """Return the rows valid for training, with ``label``, ``values`` and the split ``bucket``."""
    rows = [
        {
            **row,
            "label": to_class(row["classe"]),
            "values": [row[sensor] for sensor in SENSORS],
            "bucket": int(md5(f"42:{row['reading_id']}".encode()).hexdigest()[:8], 16)
            % 100,
        }
        for row in readings
    ]
    return [
        r for r in rows if r["label"] in range(100) and all(map(is_finite, r["values"]))
    ]


def trace_decision_paths(
    values, scaler: list[dict], trees: list[dict]
) -> list[list[dict]]:
    """Return a reading's root-to-leaf path through each tree, ordered by tree id."""
    features = {
        row["feature_no"]: (values[row["feature_no"]] - row["mean_value"])
        / row["std_dev"]
        for row in scaler
        if row["std_dev"]
    }
    paths = []
    for tree in sorted(trees, key=lambda tree: tree["tree_id"]):
        path = [tree["nodes"][0]]
        while (node := path[-1]).get("left_node") is not None:
            goes_left = features.get(node["feature_no"], 0.0) <= node["threshold"]
            path.append(tree["nodes"][node["left_node" if goes_left else "right_node"]])
        paths.append(path)
    return paths


def class_probabilities(node: dict) -> list[float]:
    total = sum(node["class_counts"])
    return [count / total for count in node["class_counts"]]


def probabilities(values, scaler: list[dict], trees: list[dict]) -> list[float]:
    probs = [
        class_probabilities(path[-1])
        for path in trace_decision_paths(values, scaler, trees)
    ]
    return [sum(column) / len(trees) for column in zip(*probs)]


def predict(values, scaler: list[dict], trees: list[dict]) -> int:
    probs = probabilities(values, scaler, trees)
    return probs.index(max(probs))


def weighted_f1(pairs: list[tuple[int, int]]) -> float:
    """Compute the support-weighted F1 score of ``(actual, predicted)`` pairs."""
    actual, predicted = zip(*pairs)
    f1 = {
        c: 2 * pairs.count((c, c)) / (actual.count(c) + predicted.count(c))
        for c in set(actual)
    }
    return sum(f1[c] for c in actual) / len(pairs)
