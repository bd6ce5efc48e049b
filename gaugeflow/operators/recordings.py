"""Diagnose faults in recorded CSV exports. See ``operators.csv_files`` for the ``lines`` format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import expand_struct_once
from gaugeflow.operators import csv_files
from gaugeflow.operators.prepare import drop_unscorable
from gaugeflow.schema import NORMAL_CLASS, SENSOR_TAGS, SENSORS


def filter_scorable_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of readable files, dropping any with a missing, null or NaN sensor."""
    cells = csv_files.with_cells(
        csv_files.filter_readable_data_lines(lines), SENSOR_TAGS
    )
    return drop_unscorable(
        cells.select("file_path", "line_no", expand_struct_once(F.struct(*SENSORS)))
    )


def diagnose_files(lines: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each file's status, line counts, most frequent fault and that fault's first line.

    ``scored`` is the output of ``filter_scorable_lines`` with a ``predicted`` class added. Ties go
    to the lowest fault class. Statistics are null for files that are unreadable or lack a sensor.
    """
    is_fault = F.col("predicted") != NORMAL_CLASS
    fault_sort_key = F.struct(-F.col("lines"), "predicted", "lines", "first_line")
    fault_summary = (
        scored.groupBy("file_path", "predicted")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("scored"),
            F.sum(F.when(is_fault, F.col("lines"))).alias("faults"),
            F.min(F.when(is_fault, fault_sort_key)).alias("main"),
        )
    )
    status = (
        F.when(~csv_files.is_readable(), "unreadable")
        .when(csv_files.first_missing(SENSOR_TAGS).isNotNull(), "missing_sensor")
        .otherwise("scored")
    )
    stats = {
        "data_lines": F.col("data_lines"),
        "scored_lines": F.zeroifnull("scored"),
        "fault_lines": F.zeroifnull("faults"),
        "main_fault": F.col("main.predicted"),
        "main_fault_lines": F.zeroifnull("main.lines"),
        "first_line": F.col("main.first_line"),
    }
    return (
        csv_files.describe_files(lines)
        .join(fault_summary, "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            *(
                F.when(status == "scored", stat).alias(name)
                for name, stat in stats.items()
            ),
        )
    )
