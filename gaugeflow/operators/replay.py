"""Validate CSV exports and parse them into readings for publishing.

All functions take a ``lines`` DataFrame as described in ``operators.csv_files``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import infer_narrowest_type
from gaugeflow.functions.numbers import all_present, to_class
from gaugeflow.operators import csv_files
from gaugeflow.schema import EXPORT_HEADER, SENSORS

# Maps each column type to its compatible cell types, ordered narrowest first.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp": ["timestamp"],
}


def with_export_status(lines: DataFrame) -> DataFrame:
    """Add the file's ``status`` and, for ``missing_column``, the ``first_missing`` column name."""
    missing = F.when(csv_files.is_readable(), csv_files.first_missing(EXPORT_HEADER))
    status = csv_files.unreadable_reason().when(missing.isNotNull(), "missing_column")
    return lines.withColumns(
        {"status": status.otherwise("ok"), "first_missing": missing}
    )


def find_rejected_exports(lines: DataFrame) -> DataFrame:
    """Return the files that fail validation and the reason, without parsing data lines."""
    headers = with_export_status(lines.filter(~csv_files.is_data_line()))
    return headers.filter(F.col("status") != "ok").select(
        "file_path", "status", "first_missing"
    )


def validate_exports(lines: DataFrame) -> DataFrame:
    """Return each file's status, data line count and, if valid, incomplete line count."""
    values = csv_files.with_cells(lines, EXPORT_HEADER)
    incomplete = F.count_if(
        csv_files.is_data_line() & ~all_present([*SENSORS, "classe"])
    )
    return with_export_status(
        csv_files.describe_files(values, incomplete.alias("incomplete"))
    ).select(
        "file_path",
        "status",
        "first_missing",
        "data_lines",
        F.when(F.col("status") == "ok", F.col("incomplete")).alias("incomplete_lines"),
    )


def parse_accepted_readings(lines: DataFrame) -> DataFrame:
    """Parse sensor values and ``classe_real`` from readable files with all required columns."""
    valid_lines = lines.filter(csv_files.first_missing(EXPORT_HEADER).isNull())
    cells = csv_files.with_cells(
        csv_files.filter_readable_data_lines(valid_lines), EXPORT_HEADER
    )
    return cells.select(
        "file_path", "line_no", *SENSORS, to_class("classe").alias("classe_real")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type across readable files, with file and non-empty cell counts."""
    records = csv_files.with_fields(lines.filter(csv_files.is_readable()))
    is_first_occurrence = (
        F.array_position("header", F.col("column_name")) == F.col("place") + 1
    )
    cell = F.when(
        csv_files.is_data_line(), F.nullif(F.get("fields", "place"), F.lit(""))
    )
    column_stats = (
        records.select("*", F.posexplode("header").alias("place", "column_name"))
        .filter((F.col("column_name") != "") & is_first_occurrence)
        .select("column_name", "line_no", cell.alias("cell"))
        .withColumn(
            "cell_type",
            F.when(F.col("cell").isNotNull(), infer_narrowest_type(F.col("cell"))),
        )
        .groupBy("column_name")
        .agg(
            F.count_if(~csv_files.is_data_line()).alias("files"),
            F.count("cell").alias("filled_cells"),
            F.collect_set("cell_type").alias("cell_types"),
        )
    )
    inferred = F.when(F.col("filled_cells") == 0, "string")
    for column_type, cell_types in _COMPATIBLE_TYPES.items():
        is_compatible = F.size(F.array_except("cell_types", F.lit(cell_types))) == 0
        inferred = inferred.when(is_compatible, column_type)
    return column_stats.withColumn("inferred_type", inferred.otherwise("string")).drop(
        "cell_types"
    )
