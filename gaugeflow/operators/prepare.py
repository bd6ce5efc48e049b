"""Parse and clean raw exports into readings for model training."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import to_number
from gaugeflow.functions.numbers import all_finite, all_present, to_class
from gaugeflow.schema import SENSOR_OF_TAG, SENSOR_TAGS, SENSORS

# MLlib's tree learners accept at most 100 classes.
MAX_LABEL = 99


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, raising a ``ValueError`` that names the first missing one."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"Required column {missing[0]} is missing; found {df.columns}")
    return df.select(*columns)


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, skipping any that are missing."""
    return df.select(*(column for column in columns if column in df.columns))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def cast_features(
    df: DataFrame, features: Sequence[str] = SENSORS, strict: bool = False
) -> DataFrame:
    """Cast ``features`` to double. Non-numeric text becomes null or fails the job if ``strict``."""
    return df.withColumns(
        {feature: _as_double(df, feature, strict) for feature in features}
    )


def cast_label(
    df: DataFrame, input_col: str = "classe", output_col: str = "label"
) -> DataFrame:
    """Add ``output_col``: ``input_col`` truncated toward zero, or null if not a valid int."""
    is_int = dict(df.dtypes)[input_col] == "int"
    return df.withColumn(
        output_col, F.col(input_col) if is_int else to_class(_as_double(df, input_col))
    )


def parse_readings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Extract the sensors, ``classe`` and optional ``reading_id`` from a table or CSV export.

    Sensor columns may use their tags, like ``P-TPT``, or their table column names, like ``p_tpt``.
    """
    sensor_cols = SENSORS if set(SENSORS) & set(raw_df.columns) else SENSOR_TAGS
    id_cols = ["reading_id"] if "reading_id" in raw_df.columns else []
    selected = select_required(raw_df, [*id_cols, *sensor_cols, "classe"])
    return cast_features(
        selected.withColumnsRenamed(SENSOR_OF_TAG), [*SENSORS, "classe"], strict
    )


def is_complete(features: Sequence[str] = SENSORS, label_col: str = "label") -> Column:
    """Return whether a row has a label and no null or NaN features. Infinite values are allowed."""
    return all_present(features) & F.col(label_col).isNotNull()


def drop_incomplete(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Drop rows with a missing ``label`` or feature."""
    return df.filter(is_complete(features))


def drop_unscorable(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Drop rows with a missing feature. A missing class or timestamp does not prevent scoring."""
    return df.filter(all_present(features))


def is_usable() -> Column:
    """Return whether a row is valid for training: finite sensors and a ``label`` from 0 to 99."""
    return all_finite(SENSORS) & F.col("label").between(0, MAX_LABEL)


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Add ``label`` and keep the rows that are valid for training."""
    return cast_label(readings).filter(is_usable())


def _as_double(df: DataFrame, column: str, strict: bool = False) -> Column:
    value = F.col(column)
    if dict(df.dtypes)[column] != "string":
        return value.cast("double")
    if not strict:
        return to_number(value)
    parse_error = F.raise_error(F.concat(F.lit(f"{column} is not a number: "), value))
    return F.when(value.isNotNull(), F.coalesce(to_number(value), parse_error))
