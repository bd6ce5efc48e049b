"""Helpers for building test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.schema import (
    EXPORT_HEADER,
    HISTORY_HEADER,
    SENSOR_TAGS,
    SENSORS,
    TABLE_FIELDS,
)

# Ten minutes before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 50)

DEFAULT_SENSOR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)
EXPORT_HEADER_LINE = ",".join(EXPORT_HEADER)
HISTORY_HEADER_LINE = ",".join(HISTORY_HEADER)


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def timestamp_string_at(seconds: int) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def reading(
    reading_id,
    values=DEFAULT_SENSOR_VALUES,
    classe=0.0,
    well_id=1,
    measured_at=START_TIME,
) -> dict:
    metadata = {
        "reading_id": reading_id,
        "well_id": well_id,
        "measured_at": measured_at,
    }
    return {**metadata, **dict(zip(SENSORS, values)), "classe": classe}


def payload(
    values=DEFAULT_SENSOR_VALUES, classe_real=0, timestamp_envio=timestamp_string_at(0)
) -> bytes:
    body = dict(
        zip(SENSOR_TAGS, values),
        classe_real=classe_real,
        timestamp_envio=timestamp_envio,
    )
    return json.dumps(body).encode()


def make_message(offset_no, body, partition_id=0, appended_at=START_TIME) -> dict:
    message_key = {"partition_id": partition_id, "offset_no": offset_no}
    return {**message_key, "appended_at": appended_at, "payload": body}


def logged(
    log_id,
    prediction=0.0,
    classe_real=0,
    sent_at=timestamp_string_at(0),
    batch_id=0,
    **overrides,
) -> dict:
    entry = {
        "log_id": log_id,
        "batch_id": batch_id,
        "written_at": START_TIME,
        "timestamp_envio": sent_at,
    }
    classes = {"prediction": prediction, "classe_real": classe_real}
    return {
        **entry,
        **dict(zip(SENSORS, DEFAULT_SENSOR_VALUES)),
        **classes,
        **overrides,
    }


def write_part(folder: Path, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to the table as a new Parquet part file, simulating an incremental load."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_FIELDS[table]))
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table, leaving it empty if no rows are given."""
    for table in TABLE_FIELDS:
        write_part(folder, table, tables.get(table, []))
    return str(folder)


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with NaN equal to NaN and a tolerance for floats."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-10
        )
    return a == b


def _sort_key(row: tuple) -> list:
    def to_sortable(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return [to_sortable(value) for value in row]
