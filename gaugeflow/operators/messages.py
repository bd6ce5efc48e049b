"""Encode and parse messages: JSON objects with five sensors, the true class and the send time.

All transformations are row-wise, so they support both batch and streaming DataFrames.
"""

from functools import cache
from math import nan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import expand_struct_once, alias_columns
from gaugeflow.functions.times import SEND_TIME_FORMAT, to_send_time
from gaugeflow.operators.prepare import drop_unscorable
from gaugeflow.schema import SENSOR_TAGS, SENSORS, TAG_OF_SENSOR

_NON_FINITE_WORDS = ("NaN", "Infinity", "-Infinity")
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_unparsed"}
_JSON_SPACE = " \t\r\n"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_BARE_VALUE = r"-?\d[\d.eE+-]*+|true|false|null|NaN|-?Infinity"
_JSON_TOKENS = rf"^(?:{_JSON_STRING}|{_JSON_BARE_VALUE}|[\s{{}}\[\],:])*+\z"


def with_send_time(readings: DataFrame, send_time: Column | None = None) -> DataFrame:
    """Add ``timestamp_envio`` from ``send_time`` (default: now), truncated to seconds."""
    send_time = (
        F.localtimestamp() if send_time is None else send_time.cast("timestamp_ntz")
    )
    return readings.withColumn(
        "timestamp_envio",
        F.substring(send_time.cast("string"), 1, len(SEND_TIME_FORMAT)),
    )


def parse_send_time(df: DataFrame) -> DataFrame:
    """Parse ``timestamp_envio`` into a ``sent_at`` timestamp, or null if it is malformed."""
    return df.withColumn("sent_at", to_send_time("timestamp_envio"))


def encode_messages(readings: DataFrame) -> DataFrame:
    """Serialize the seven message columns to a UTF-8 JSON ``payload``. Null sensors become NaN."""
    body = F.struct(
        *(
            F.coalesce(sensor, F.lit(nan)).alias(tag)
            for sensor, tag in TAG_OF_SENSOR.items()
        ),
        "classe_real",
        "timestamp_envio",
    )
    payload = F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
    return readings.withColumn("payload", payload).drop(
        *SENSORS, "classe_real", "timestamp_envio"
    )


def decode_payload(messages: DataFrame, output_col: str = "payload_text") -> DataFrame:
    """Add the payload decoded as a string, or null if it is not valid UTF-8."""
    return messages.withColumn(
        output_col, F.try_validate_utf8(F.col("payload").cast("string"))
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the sensors, ``classe_real``, ``timestamp_envio`` and ``is_object`` from ``payload``.

    All seven message fields are null unless the payload is exactly one complete JSON object. An
    invalid value nulls only its own field.

    A single typed ``from_json`` handles nearly every payload, but is too lenient in three ways: it
    ignores trailing text, accepts ``+INF`` as a number, and keeps the earlier value of a duplicate
    key if the last one is invalid. Only payloads that could be affected are reparsed strictly.
    """
    return (
        decode_payload(messages, "_text")
        .withColumn("_typed", _from_json(F.col("_text"), "double", "int"))
        .withColumn("_fields", _extract_message_fields("_text", "_typed"))
        .select(*messages.columns, expand_struct_once(F.col("_fields")))
    )


def parse_scorable_readings(messages: DataFrame) -> DataFrame:
    """Parse the messages and drop those with a null or NaN sensor, which cannot be scored."""
    return drop_unscorable(parse_messages(messages)).drop("is_object")


def with_rejection_reason(parsed: DataFrame) -> DataFrame:
    """Add the rejection ``reason``, if any, and the first invalid sensor as ``first_sensor``."""
    first_null = F.coalesce(*(F.when(F.isnull(sensor), sensor) for sensor in SENSORS))
    first_nan = F.coalesce(*(F.when(F.isnan(sensor), sensor) for sensor in SENSORS))
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "no_payload")
        .when(~F.col("is_object"), "not_json_object")
        .when(first_null.isNotNull(), "missing_sensor")
        .when(first_nan.isNotNull(), "nan_sensor")
    )
    first_sensor = F.when(F.col("is_object"), F.coalesce(first_null, first_nan))
    return parsed.withColumns({"reason": reason, "first_sensor": first_sensor})


def _from_json(text: Column, sensor_type: str, class_type: str) -> Column:
    sensors = ", ".join(f"`{tag}` {sensor_type}" for tag in SENSOR_TAGS)
    schema = (
        f"{sensors}, classe_real {class_type}, timestamp_envio string, _unparsed string"
    )
    return F.from_json(text, schema, _JSON_OPTIONS)


@cache
def _extract_message_fields(text_col: str, typed_col: str) -> Column:
    text, typed = F.col(text_col), F.col(typed_col)
    close_brace_pos = F.octet_length(F.substring_index(text, "}", 1)) + 1
    can_use_typed_parse = (
        typed["_unparsed"].isNull()
        & F.substr(text.cast("binary"), close_brace_pos)
        .cast("string")
        .isin("}", "}\n", "}\r\n")
        & ~text.contains("I")
        & ~text.contains("\\")
    )
    # Transforming a one-element array binds the second parse to a variable, so it runs only once.
    variants = F.array(_from_json(text, "variant", "variant"))
    strict_fields = F.transform(
        variants, lambda parsed: _extract_variant_fields(parsed, text)
    )[0]
    return (
        F.when(can_use_typed_parse, _extract_typed_fields(typed, text))
        .when(_is_complete_json_object(text), strict_fields)
        .otherwise(_null_fields())
    )


def _is_complete_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON object.

    There is no trailing content if and only if removing the last non-whitespace character makes
    parsing fail.
    """

    def starts_with_object(value: Column) -> Column:
        return F.from_json(value, "_unparsed string", _JSON_OPTIONS)[
            "_unparsed"
        ].isNull()

    trimmed = F.btrim(text, F.lit(_JSON_SPACE))
    truncated = F.left(trimmed, F.length(trimmed) - 1)
    return (
        starts_with_object(text)
        & ~starts_with_object(truncated)
        & text.rlike(_JSON_TOKENS)
    )


def _fields(
    sensors: list[Column], true_class: Column, send_time: Column, is_object: bool
) -> Column:
    columns = dict(zip(SENSORS, sensors))
    columns.update(
        classe_real=true_class, timestamp_envio=send_time, is_object=is_object
    )
    return F.struct(*alias_columns(columns))


def _null_fields() -> Column:
    null = F.lit(None)
    return _fields([null] * len(SENSORS), null, null, is_object=False)


def _extract_number_literal(value: Column, key: str, text: Column) -> Column:
    """Return the payload's raw numeric literal for ``key`` if it equals ``value``, else null."""
    literal = F.regexp_extract(text, rf'(?s)^.*"{key}"\s*:\s*(-?\d[\d.eE+-]*+)?', 1)
    return F.when(literal.try_cast("double") == value.try_cast("double"), literal)


def _extract_send_time(parsed: Column, text: Column) -> Column:
    """Return the send time as a string, preserving the original literal if it is a number.

    Parsing reformats unquoted numbers. Unlike timestamps, they never contain a space.
    """
    send_time = parsed["timestamp_envio"]
    literal = F.when(
        ~send_time.contains(" "),
        _extract_number_literal(send_time, "timestamp_envio", text),
    )
    return F.coalesce(literal, send_time)


def _extract_typed_fields(parsed: Column, text: Column) -> Column:
    sensors = [parsed[tag] for tag in SENSOR_TAGS]
    return _fields(
        sensors, parsed["classe_real"], _extract_send_time(parsed, text), is_object=True
    )


def _extract_variant_fields(parsed: Column, text: Column) -> Column:
    """Extract the message fields from variant values, which distinguish numbers from strings."""

    def extract_sensor(tag: str) -> Column:
        value = parsed[tag]
        number = parsed[tag].try_cast("double")
        is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        is_non_finite = value.cast("string").isin(*_NON_FINITE_WORDS)
        # A variant stores -0.0 as a decimal and loses the sign, so recover it from the raw text.
        signed_zero = F.when(
            number == 0, _extract_number_literal(number, tag, text).cast("double")
        )
        return F.when(is_number | is_non_finite, F.coalesce(signed_zero, number))

    true_class = parsed["classe_real"]
    return _fields(
        [extract_sensor(tag) for tag in SENSOR_TAGS],
        F.when(F.schema_of_variant(true_class) == "BIGINT", true_class.try_cast("int")),
        _extract_send_time(parsed, text),
        is_object=True,
    )
