"""Helpers for expanding a row into columns or multiple rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.schema import SENSORS


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row per mapping of names to columns or literals."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown through a projection copies the projected expression into the filter, which
    would parse or score every row again. A generator blocks that pushdown.
    """
    return F.inline(F.array(struct))


def unpivot_sensors(sensors: Sequence[str] = SENSORS) -> Column:
    """Emit one ``(sensor, sensor_value)`` row per sensor column."""
    return explode_rows(
        {"sensor": sensor, "sensor_value": F.col(sensor)} for sensor in sensors
    )


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Aggregate ``df`` in one pass, with one row per mapping of names to aggregates or literals.

    Unlike a ``groupBy``, this returns every row even if ``df`` is empty.
    """
    structs = F.array(*(F.struct(*alias_columns(row)) for row in rows))
    return df.agg(structs.alias("rows")).select(F.inline("rows"))


def constant_columns(values: Mapping[str, float]) -> Column:
    """Emit constant double columns for a query that is rerun with different values.

    Spark inlines plain literals into generated code. These values are passed as data instead, so
    each iteration reuses the generated class that the JVM has already optimised.
    """
    fields = ", ".join(
        f"double('{float(value)!r}') AS {name}" for name, value in values.items()
    )
    return F.expr(f"inline(array(struct({fields})))")
