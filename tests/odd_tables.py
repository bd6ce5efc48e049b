"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime
from math import inf, nan

from gaugeflow.schema import SENSORS
from tests.helpers import (
    EXPORT_HEADER_LINE,
    HISTORY_HEADER_LINE,
    timestamp_at,
    timestamp_string_at,
    logged,
    make_message,
    payload,
    reading,
)

EDGE_CASE_VALUES = (None, nan, inf, -inf, 0.0, -0.0)
EDGE_CASE_CLASSES = (
    None,
    nan,
    inf,
    -0.5,
    -1.0,
    2.7,
    99.9,
    100.0,
    2147483647.5,
    2147483648.0,
    -3e9,
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "junk",
    " 2024-03-10 02:00:00",
    "2024-03-10 02:00:00 ",
    "2024-03-10T02:00:00",
    "2024-03-10 02:00:00.5",
    "2024-3-10 2:00:00",
    "2024-02-30 00:00:00",
    "2024-03-10 24:00:00",
    "1969-12-31 23:59:59",
    "2024-03-10",
    '# "a", b\\',
)
MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"{}",
    b"[1]",
    b"null",
    b"\xc3(",
    b"text",
    payload()[:-9],
)


def make_random_tree(
    rng: random.Random, depth: int, split_chance: float = 0.85
) -> list[dict]:
    """Return random decision tree nodes with thresholds on a grid the test readings hit exactly."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        index = len(nodes)
        nodes.append(
            {"class_counts": [rng.choice([0, 0, rng.random()]) for _ in range(10)]}
        )
        nodes[index]["class_counts"][rng.randrange(4)] += rng.uniform(0.1, 9)
        if remaining_depth and rng.random() < split_chance:
            nodes[index].update(
                feature_no=rng.randrange(5), threshold=rng.randrange(-6, 7) / 4
            )
            nodes[index].update(
                right_node=build_subtree(remaining_depth - 1),
                left_node=build_subtree(remaining_depth - 1),
            )
        return index

    build_subtree(depth)
    return nodes


def make_model_tables() -> dict[str, list[dict]]:
    """Build model tables with unsorted rows, tree ID gaps, a zero std_dev and single-leaf trees."""
    rng = random.Random(1)
    scaler = [
        {"feature_no": index, "sensor": sensor, "mean_value": 1.0, "std_dev": std_dev}
        for index, (sensor, std_dev) in enumerate(
            zip(SENSORS, (2.0, 0.5, 1.0, 4.0, 0.0))
        )
    ]
    trees = [
        {"tree_id": 700 - 7 * i, "nodes": make_random_tree(rng, 4)} for i in range(120)
    ]
    return {"model_scaler": scaler[::-1], "model_trees": trees}


def make_all_tables() -> dict[str, list[dict]]:
    rng = random.Random(2)
    return {
        "training_readings": _make_readings(rng),
        "telemetry_messages": _make_messages(rng),
        "prediction_log": _make_prediction_log(rng),
        "replay_files": [
            {"file_path": path, "file_text": text} for path, text in EXPORTS.items()
        ],
        "history_files": [
            {
                "file_path": path,
                "modified_at": timestamp_at(rng.randrange(20)),
                "file_text": text,
            }
            for path, text in make_history_texts().items()
        ],
        **make_model_tables(),
    }


EXPORTS = {
    "plain.csv": f"{EXPORT_HEADER_LINE}\n1,2,3,4,5,0\n1,2,3,4,5,0\n\n1.5,2e3,-.5,+4.,5,2.7",
    "a b+c%20/crlf.csv": f"\r\n{EXPORT_HEADER_LINE},big\r\n1,2,3,4,5,3.0,2147483648\r\n\r\n",
    "cells.csv": f'{EXPORT_HEADER_LINE}\n"1.5", 2 ,"",NaN,-Infinity,1\n1d,inf,0x1,"1,5",nan,3e9\n1,2\n \n',
    "reordered.csv": (
        "note,classe,P-JUS-CKGL,T-JUS-CKP,P-MON-CKP,T-TPT,P-TPT,classe,,when,huge,spare\n"
        '"válvula, ""9""",1,5,4,3,2,1,x,x,2024-03-10 02:30:00,9223372036854775808,\n'
    ),
    "quoted.csv": '"P-TPT",T-TPT,P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,"classe",n\n1,2,3,4,5,6,+07\n',
    "header_only.csv": EXPORT_HEADER_LINE,
    "empty.csv": "",
    "blank.csv": "\n\r\n",
    "ragged.csv": f"{EXPORT_HEADER_LINE}\n1,2,3,4,5,0\n1,2,3,4,5,0,\n",
    "ragged_and_missing.csv": "a,b\n1,2,3\n",
    "wrong_case.csv": "P-TPT,t-tpt, P-MON-CKP,T-JUS-CKP,P-JUS-CKGL,classe\n1,2,3,4,5,0\n",
}


def make_history_texts() -> dict[str, str]:
    def make_csv(*class_pairs: str) -> str:
        return "\n".join(
            [
                HISTORY_HEADER_LINE,
                *(
                    f"{timestamp_string_at(700)},1,2,3,4,5,{pair}"
                    for pair in class_pairs
                ),
            ]
        )

    texts = {
        "batch_0/part-0.csv": make_csv(
            "1.0,1", "1.0,1", "2.9,2.1", "NaN,1", "3e9,3e9", ",", "x,1"
        ),
        "batch_0/part-1.csv": "",
        "batch_00/part-0.csv": make_csv("4.0,4"),
        "batch_1/part-0.csv": make_csv("1.0,1,too many"),
        "batch_2/part-0.csv": make_csv(),
        "batch_3/part-0.csv": make_csv("1.0"),
        "batch_4/part-é.csv": 'classe_real,site,prediction\r\n2,"a,b",3.0\r\n',
        "batch_5/part-0.csv": "\n",
        "batch_6/part-0.csv": "",
        "batch_7_copy/part-0.csv": make_csv("5.0,5"),
        "batch_1234567890123456789/part-0.csv": make_csv("5.0,5"),
        **{
            f"batch_{i}/part-0.csv": make_csv(f"{i % 3}.0,{i % 2}")
            for i in range(60, 115)
        },
    }
    texts |= {f"{path.split('/')[0]}/_SUCCESS": "" for path in texts}
    uncommitted_or_invalid_paths = (
        "batch_200/part-0.csv",
        "batch_200/deep/_SUCCESS",
        "batch_0/_temporary/0/part-0.csv",
        "batch_0/part-_temporary.csv",
        "batch_0/part-0.csv.bak",
        "batch_0/Part-0.csv",
        "backup/batch_0/part-0.csv",
    )
    return texts | dict.fromkeys(uncommitted_or_invalid_paths, make_csv("6.0,6"))


def _make_sensor_values(rng: random.Random) -> list:
    return [
        _maybe_inject_edge_case(rng, rng.randrange(-6, 10) / 2, EDGE_CASE_VALUES, 0.04)
        for _ in SENSORS
    ]


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_readings(rng: random.Random) -> list[dict]:
    rows, seconds, values, base_label = [], 0.0, _make_sensor_values(rng), 1.0
    for i, reading_id in enumerate(rng.sample(range(-(10**12), 10**12), 900)):
        seconds += _maybe_inject_edge_case(
            rng, rng.choice([1, 30, 60]), (0, 60.000001, 61, 7200), 0.06
        )
        values = [
            _maybe_inject_edge_case(rng, old, [new], 0.08)
            for old, new in zip(values, _make_sensor_values(rng))
        ]
        base_label = _maybe_inject_edge_case(
            rng, base_label, (0.0, 0.0, 1.0, 2.0, 3.0), 0.1
        )
        well_id = _maybe_inject_edge_case(rng, i // 300 - 1, [None], 0.01)
        label = _maybe_inject_edge_case(rng, base_label, EDGE_CASE_CLASSES, 0.05)
        timestamp = _maybe_inject_edge_case(rng, timestamp_at(seconds), [None], 0.01)
        rows.append(reading(reading_id, values, label, well_id, timestamp))
    return rows


def _make_messages(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(400):
        sent_at = _maybe_inject_edge_case(
            rng,
            timestamp_string_at(20 * i - rng.choice([0, 0, 20, 600, 660, 90_000])),
            EDGE_CASE_TIMESTAMPS,
        )
        true_class = _maybe_inject_edge_case(
            rng, rng.randrange(4), (None, -1, 10, 3.0, "3", 2**31 - 1, 2**31)
        )
        body = _maybe_inject_edge_case(
            rng,
            payload(_make_sensor_values(rng), true_class, sent_at),
            MALFORMED_PAYLOADS,
            0.1,
        )
        body = _maybe_inject_edge_case(
            rng, body, [row["payload"] for row in rows] or [body], 0.1
        )
        partition_id = rng.choice([-1, 0, 0, 2**40])
        offset_no = (i - 50) * (3**30 if partition_id else 1000)
        rows.append(
            make_message(offset_no, body, partition_id, timestamp_at(500.25 * i))
        )
    return rows + [
        make_message(0, None, partition_id=9, appended_at=datetime(2030, 1, 1))
    ]


def _make_prediction_log(rng: random.Random) -> list[dict]:
    rows = []
    for log_id in rng.sample(range(-5000, 5000), 600):
        sent_at = _maybe_inject_edge_case(
            rng,
            timestamp_string_at(rng.randrange(200) * 30 + rng.choice([0, 0, 1])),
            EDGE_CASE_TIMESTAMPS,
        )
        prediction = _maybe_inject_edge_case(
            rng, float(rng.choice([0, 0, 1, 2, 10])), EDGE_CASE_CLASSES
        )
        true_class = _maybe_inject_edge_case(rng, rng.randrange(4), (None, -1, 105))
        batch_id = _maybe_inject_edge_case(
            rng, rng.randrange(-3, 70), (100, 102, 10**17)
        )
        written_at = timestamp_at(rng.choice([0, 0.5, 90_000]))
        values = dict(zip(SENSORS, _make_sensor_values(rng)))
        rows.append(
            logged(
                log_id, prediction, true_class, sent_at, batch_id, written_at=written_at
            )
        )
        rows[-1].update(values)
    return rows + rows[:40] + rows[:1] * 60
