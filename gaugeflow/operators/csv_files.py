"""Parse multiple CSV files, each with its own header, into a single table of lines.

A *lines* table has one row per non-empty line:

- ``file_path``, ``line_no`` and ``line``. The header is line 0 and data lines start at 1.
- ``header``: the file's column names.
- ``ragged``: whether any line in the file has more fields than the header.
- ``damaged``: whether the file could not be read completely.

A damaged or headerless file has only line 0, with null ``line`` and ``header``.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import (
    get_field_by_name,
    split_fields,
    split_lines,
    to_number,
)
from gaugeflow.functions.rows import expand_struct_once
from gaugeflow.operators.joins import lookup_join
from gaugeflow.schema import SENSOR_OF_TAG
from gaugeflow.session import checkpoint_dataframe

_LINE_COLUMNS = ("file_path", "line_no", "line", "header", "ragged", "damaged")
_LONG_FILE_BYTES = 2**18
_LINES_PER_CHUNK = 1000

# Split metadata rows include a path and a header, so fewer of them fit in a broadcast.
_MAX_BROADCAST_SPLITS = 100_000

# Allowed differences between a file's size and the total bytes of its lines and newlines: the
# trailing newline may be missing, and the scan strips any byte order mark.
_UNACCOUNTED_BYTES = (0, -1, 3, 2)


def split_files_into_lines(texts: DataFrame) -> DataFrame:
    """Build a lines table from whole files given as ``file_path`` and ``file_text``.

    Each file is split into lines and checked for ragged rows in the task that reads it. Large files
    are then repartitioned in chunks to parallelise field parsing; a second scan to select them is
    much cheaper than shuffling everything. A null ``file_text`` marks a damaged file.
    """
    is_large = F.octet_length("file_text") > _LONG_FILE_BYTES
    chunk_id = F.floor(F.col("line_no") / _LINES_PER_CHUNK)
    large_file_lines = _explode_lines(texts.filter(is_large)).repartition(
        "file_path", chunk_id
    )
    return _explode_lines(texts.filter(~is_large)).union(large_file_lines)


def merge_file_splits(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """Build a lines table for files of any size from a scan that stops silently on read errors.

    ``scanned`` has ``file_path``, ``file_bytes``, ``split_start`` and ``text``. ``files`` has every
    ``file_path`` with its ``size_bytes``, since empty or deleted files do not appear in a scan.
    If a file's lines do not add up to its size, it is marked damaged and all its lines are dropped.

    The first pass computes per-split metadata and the second numbers lines across splits. Split
    sizes depend on the active executors, so both passes read the same checkpointed scan.
    """
    scanned = checkpoint_dataframe(scanned)
    unread_bytes = F.max("file_bytes") - F.sum(F.octet_length("text") + 1)
    read_status = scanned.groupBy("file_path").agg(
        unread_bytes.isin(*_UNACCOUNTED_BYTES).alias("is_whole")
    )
    lines = (
        scanned.withColumn("line", F.regexp_replace("text", r"\r\z", ""))
        .filter(F.col("line") != "")
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    split_window = Window.partitionBy("file_path").orderBy("split_start")
    header = split_fields(F.first("first_line").over(split_window))
    max_fields = F.max("width").over(Window.partitionBy("file_path"))
    line_offset = F.sum("lines").over(split_window) - F.col("lines")
    splits = (
        lines.groupBy("file_path", "split_start")
        .agg(
            F.count("*").alias("lines"),
            F.min("row_id").alias("first_row_id"),
            F.min_by("line", "row_id").alias("first_line"),
            F.max(F.size(split_fields(F.col("line")))).alias("width"),
        )
        .select(
            "file_path",
            "split_start",
            header.alias("header"),
            (max_fields > F.size(header)).alias("ragged"),
            (line_offset - F.col("first_row_id")).alias("shift"),
        )
    )
    metadata = checkpoint_dataframe(
        files.join(read_status, "file_path", "left")
        .select(
            "file_path",
            (~F.coalesce("is_whole", F.col("size_bytes") == 0)).alias("damaged"),
        )
        .join(splits, "file_path", "left")
    )
    has_lines = ~F.col("damaged") & F.col("header").isNotNull()
    join_keys = ["file_path", "split_start"]
    numbered = lookup_join(
        lines, metadata.filter(has_lines), join_keys, "inner", _MAX_BROADCAST_SPLITS
    )
    numbered = numbered.withColumn("line_no", F.col("row_id") + F.col("shift"))
    placeholder_text = F.when(~F.col("damaged"), "").alias("file_text")
    empty_or_damaged = (
        metadata.filter(~has_lines).select("file_path", placeholder_text).distinct()
    )
    return numbered.select(*_LINE_COLUMNS).union(_explode_lines(empty_or_damaged))


def is_readable() -> Column:
    """Return whether the file is readable, i.e. not damaged, empty or ragged."""
    return F.col("header").isNotNull() & ~F.col("ragged")


def is_data_line() -> Column:
    """Return whether the line comes after the header."""
    return F.col("line_no") > 0


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array column."""
    return lines.withColumn("fields", split_fields(F.col("line")))


def filter_readable_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of readable files."""
    return lines.filter(is_readable() & is_data_line())


def with_cells(
    lines: DataFrame, numeric_cols: Sequence[str], texts: Sequence[str] = ()
) -> DataFrame:
    """Extract the named CSV fields as columns, mapping sensor tags to their table column names.

    Missing or empty fields become null, as do non-numeric values in ``numeric_cols``.
    """
    header, fields = F.col("header"), F.col("fields")
    column_mapping = {
        name: SENSOR_OF_TAG.get(name, name) for name in (*texts, *numeric_cols)
    }
    raw_cols = {
        column: get_field_by_name(name, header, fields)
        for name, column in column_mapping.items()
    }
    typed_cols = {
        column: (
            to_number(F.col(column))
            if name in numeric_cols
            else F.nullif(column, F.lit(""))
        )
        for name, column in column_mapping.items()
    }
    return with_fields(lines).withColumns(raw_cols).withColumns(typed_cols)


def describe_files(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file with its metadata, ``data_lines`` and any extra ``aggregates``."""
    return lines.groupBy("file_path", "header", "ragged", "damaged").agg(
        F.max("line_no").alias("data_lines"), *aggregates
    )


def unreadable_reason() -> Column:
    """Return ``damaged``, ``empty`` or ``ragged``, or null for a readable file."""
    return (
        F.when(F.col("damaged"), "damaged")
        .when(F.col("header").isNull(), "empty")
        .when(F.col("ragged"), "ragged")
    )


def find_unreadable_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each file that readers skip."""
    first_lines = lines.filter(~is_data_line() & ~is_readable())
    return first_lines.select("file_path", unreadable_reason().alias("reason"))


def first_missing(required_cols: tuple[str, ...]) -> Column:
    """Return the first required column missing from the header, or null if all are present."""
    return F.coalesce(
        *(F.when(~F.array_contains("header", name), name) for name in required_cols)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    for columns in _line_projections():
        texts = texts.select(*columns)
    return texts


@cache
def _line_projections() -> list[list[Column | str]]:
    """Return the successive ``select`` projections that turn file text into a lines table."""
    ragged = F.exists(
        "lines", lambda line: F.size(split_fields(line)) > F.size("header")
    )
    line_no = F.coalesce("line_no", F.lit(0)).cast("bigint").alias("line_no")
    damaged = F.col("lines").isNull().alias("damaged")
    return [
        ["file_path", split_lines(F.col("file_text")).alias("lines")],
        ["*", split_fields(F.get("lines", 0)).alias("header")],
        [
            "file_path",
            expand_struct_once(
                F.struct("lines", "header", ragged.alias("ragged"), damaged)
            ),
        ],
        ["*", F.posexplode_outer("lines").alias("line_no", "line")],
        ["file_path", line_no, "line", "header", "ragged", "damaged"],
    ]
