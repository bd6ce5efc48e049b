"""Column expressions for parsing CSV text.

Spark's CSV reader applies one schema to all files by position and hides each line's field count.
Telemetry files vary in schema and are validated individually, so these expressions parse them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.times import to_send_time

# A quote is special only at the start of a field; an unclosed quote runs to the end of the line.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?[^,]*+)"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = (
    r"^ *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity) *+\z"
)

_ESCAPE_PREFIX = "escaped:"


def on_one_line(text: Column) -> Column:
    """URL-encode and prefix ``text`` if it has a line break or starts with the escape prefix."""
    needs_escape = (
        text.contains("\n") | text.contains("\r") | text.startswith(_ESCAPE_PREFIX)
    )
    return F.when(
        needs_escape, F.concat(F.lit(_ESCAPE_PREFIX), F.url_encode(text))
    ).otherwise(text)


def from_one_line(cell: Column) -> Column:
    """Decode a value escaped by ``on_one_line``."""
    decoded = F.try_url_decode(F.substr(cell, F.lit(len(_ESCAPE_PREFIX) + 1)))
    return F.coalesce(F.when(cell.startswith(_ESCAPE_PREFIX), decoded), cell)


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes skip regex parsing."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def get_field_by_name(name: str, header: Column, fields: Column) -> Column:
    """Return the field in the first column named ``name``; null if the header or line lacks it."""
    return F.get(fields, F.array_position(header, name).cast("int") - 1)


def to_number(field: Column) -> Column:
    """Strictly parse a double. Values only a lenient cast accepts (``1d``, ``inf``) become null."""
    return F.when(field.rlike(_NUMBER_PATTERN), field.cast("double"))


def infer_narrowest_type(field: Column) -> Column:
    """Return the first type that fits the field: int, bigint, double, timestamp or string."""
    text = F.trim(field)
    integer_value = text.try_cast("decimal(19,0)")
    integer_type = (
        F.when(integer_value.between(-(2**31), 2**31 - 1), "int")
        .when(integer_value.between(-(2**63), 2**63 - 1), "bigint")
        .otherwise("double")
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), integer_type)
        .when(text.rlike(_NUMBER_PATTERN), "double")
        .when(to_send_time(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
