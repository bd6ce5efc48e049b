"""Numeric expressions that safely handle null, NaN and infinite input."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import inf
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` for a column or column name."""
    return F.col(value) if isinstance(value, str) else value


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, columns)


def is_finite(value: Column | str) -> Column:
    """Check that the value is finite; null for null. A range test allows Parquet pushdown."""
    value = as_column(value)
    return (value > -inf) & (value < inf)


def is_present(value: Column | str) -> Column:
    """Check that the value is neither null nor NaN. Accepts infinities and never returns null."""
    value = as_column(value)
    return value.isNotNull() & ~F.isnan(value)


def all_finite(columns: Sequence[Column | str]) -> Column:
    """Check that every column is finite."""
    return reduce(and_, map(is_finite, columns))


def all_present(columns: Sequence[Column | str]) -> Column:
    """Check that no column is null or NaN. Never returns null."""
    return reduce(and_, map(is_present, columns))


def finite_or_null(value: Column | str) -> Column:
    """Return the value if finite, else null. Adding zero normalises -0.0 to 0.0 for grouping."""
    return F.when(is_finite(value), as_column(value) + 0.0)


def to_class(value: Column | str) -> Column:
    """Truncate a number toward zero to an int class label; null if non-finite or out of range."""
    value = as_column(value)
    return F.when((value > INT_MIN - 1.0) & (value < INT_MAX + 1.0), value.cast("int"))


def md5_to_long(prefix: str, key: Column | str, digits: int) -> Column:
    """Return the first ``digits`` (at most 15) hex digits of ``md5(prefix + key)`` as a bigint.

    Unlike ``rand``, this is deterministic regardless of partitioning, row order and task retries.
    """
    digest = F.md5(F.concat(F.lit(prefix), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("bigint")


def format_percent(ratio: Column | str) -> Column:
    """Format a ratio as a percentage such as ``62.5%``, or ``N/A`` for null.

    Rounds half to even using decimal arithmetic, so ties such as 0.15% are represented exactly.
    """
    percent = F.bround(as_column(ratio).cast("decimal(24,15)") * 100, 1)
    return F.coalesce(F.concat(percent.cast("string"), F.lit("%")), F.lit("N/A"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def true_ratio(condition: Column) -> Column:
    """Compute the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))
