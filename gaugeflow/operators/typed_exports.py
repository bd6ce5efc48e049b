"""Combine CSV files with different schemas into one table with inferred column types."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import get_field_by_name
from gaugeflow.functions.rows import explode_rows
from gaugeflow.operators import csv_files
from gaugeflow.operators.replay import infer_column_types
from gaugeflow.session import create_small_dataframe

MAX_COLUMNS = 10_000

# Maps each inferred type to its Spark type and its value column in the unpivoted output.
_TYPES = {
    "int": ("int", "integer_value"),
    "bigint": ("bigint", "integer_value"),
    "double": ("double", "double_value"),
    "timestamp": ("timestamp_ntz", "time_value"),
    "string": ("string", "text_value"),
}
_CELL_FIELDS = (
    "file_path string, line_no bigint, column_name string, column_type string, "
    "integer_value bigint, double_value double, time_value timestamp_ntz, text_value string"
)


def build_typed_table(lines: DataFrame) -> DataFrame:
    """Return ``file_path``, ``line_no`` and a typed column per header name in the readable files.

    Spark column names are case-insensitive, so colliding names get a suffix such as ``_2``. Column
    metadata stores the original ``header`` and the ``inferred`` type. Raises ``ValueError`` above
    ``MAX_COLUMNS`` distinct names, a limit that headerless files can quickly reach.
    """
    columns_by_frequency = infer_column_types(lines).orderBy(
        F.desc("files"), "column_name"
    )
    columns = columns_by_frequency.head(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} distinct column names."
        )
    used_names = {"file_path", "line_no"}
    typed_cols = []
    for column in columns:
        header, inferred_type = column.column_name, column.inferred_type
        candidates = (
            f"{header}_{suffix}" if suffix > 1 else header for suffix in count(1)
        )
        name = next(name for name in candidates if name.casefold() not in used_names)
        used_names.add(name.casefold())
        metadata = {"header": header, "inferred": inferred_type}
        typed_cols.append(
            _cast_cell(header, inferred_type).alias(name, metadata=metadata)
        )
    records = csv_files.with_fields(csv_files.filter_readable_data_lines(lines))
    return records.select("file_path", "line_no", *typed_cols)


def unpivot_typed_table(df: DataFrame) -> DataFrame:
    """Unpivot ``build_typed_table`` output: one row per non-null cell, one value column per type."""
    columns = {
        f"cell_{index}": field.metadata for index, field in enumerate(df.schema[2:])
    }
    empty_df = create_small_dataframe(df.sparkSession, [], _CELL_FIELDS)
    if not columns:
        return empty_df
    null_values = dict.fromkeys(value_col for _, value_col in _TYPES.values())
    cells = explode_rows(
        {
            "column_name": metadata["header"],
            "column_type": metadata["inferred"],
            **null_values,
            _TYPES[metadata["inferred"]][1]: F.col(name),
            "is_filled": F.col(name).isNotNull(),
        }
        for name, metadata in columns.items()
    )
    unpivoted_df = df.toDF("file_path", "line_no", *columns).select(
        "file_path", "line_no", cells
    )
    return empty_df.union(unpivoted_df.filter("is_filled").drop("is_filled"))


def _cast_cell(header: str, inferred_type: str) -> Column:
    cell = F.nullif(
        get_field_by_name(header, F.col("header"), F.col("fields")), F.lit("")
    )
    return (
        cell
        if inferred_type == "string"
        else F.trim(cell).cast(_TYPES[inferred_type][0])
    )
