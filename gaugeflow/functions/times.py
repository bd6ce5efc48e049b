"""Column expressions for timestamps without a time zone (``timestamp_ntz``).

Producers stamp messages with timezone-naive local time. ``date_trunc`` and ``unix_timestamp``
would interpret these values in the session time zone and shift them around DST transitions, so
this module uses interval arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import as_column

SEND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_SEND_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_send_time(text: Column | str) -> Column:
    """Strictly parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_SEND_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def truncate_timestamp(unit: str, timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its ``"minute"`` or ``"hour"``."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    return origin + (as_column(timestamp) - origin).cast(f"interval {unit}")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast("double")


def format_day(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd``, or ``unknown`` for null."""
    return F.coalesce(
        as_column(timestamp).cast("date").cast("string"), F.lit("unknown")
    )
