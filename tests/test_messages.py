"""Tests for message parsing and encoding. All payloads, including corrupt ones, are synthetic."""

import json
import random
from datetime import datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import messages
from gaugeflow.schema import SENSOR_FIELDS, SENSOR_TAGS
from tests import brute_force
from tests.helpers import assert_same_rows, payload
from tests.odd_tables import MALFORMED_PAYLOADS, EDGE_CASE_TIMESTAMPS

JSON_VALUES = (
    *("1", "-0", "1.5", "1E2", "1e999", "0.1e-2", "2147483647", "2147483648", "9" * 50),
    *(
        "0.30000000000000004",
        "123456789.123456789012345678",
        "NaN",
        "Infinity",
        "-Infinity",
    ),
    *(
        '"NaN"',
        '"Infinity"',
        '"-Infinity"',
        '"N\\u0061N"',
        '"1.5"',
        '""',
        '"nan"',
        '" NaN"',
    ),
    *(
        '"+INF"',
        '"-INF"',
        '"+Infinity"',
        '"+\\u0049NF"',
        "+INF",
        "-INF",
        "+Infinity",
        "-NaN",
    ),
    *(
        "null",
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
        "01",
        "1.",
        ".5",
        "+1",
        "'1'",
        "0x1",
        "",
    ),
)
PAYLOAD_TEMPLATES = (
    *(" %s ", "%s\n", "%s\r\n", "\t%s\n\n", "%s junk", "%s}", "%s{}", "%s,", "[%s]"),
    *('{"inner": %s}', "%s\x00", "%s\x0c", "\ufeff%s", "/* note */ %s"),
)
EXTRA_JSON_FIELDS = (
    *(
        '"P-TPT": "x"',
        '"P-TPT": null',
        '"P-TPT": 7',
        '"p-tpt": 7',
        '"P\\u002dTPT": 7',
        "",
    ),
    *('"classe_real": 1.0', '"x": {"T-TPT": 9}', '"x": "}"', '"x": INF', '"x": "a\tb"'),
    *(
        '"_unparsed": "x"',
        '"timestamp_envio": "a\\x',
        '"timestamp_envio": "\\"é\\n\\u00e9"',
    ),
    '"x": "' + 'long \\" ' * 20_000 + '"',
)


def parse_payloads(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "no int, payload binary")
    return messages.parse_messages(df)


def assert_parsed_like_python(spark, payloads):
    expected = [(i, *brute_force.decode(body)) for i, body in enumerate(payloads)]
    assert_same_rows(
        parse_payloads(spark, payloads).drop("payload").collect(), expected
    )


def test_parses_json_value_types_in_sensor_and_label_fields(spark):
    keys = ("P-TPT", "classe_real")
    bodies = [
        f'{{"{key}": {value}, "T-TPT": 2}}' for key in keys for value in JSON_VALUES
    ]
    assert_parsed_like_python(spark, [body.encode() for body in bodies])


def test_payload_must_be_single_complete_utf8_json_object(spark):
    wrapped = [
        (template % payload().decode()).encode() for template in PAYLOAD_TEMPLATES
    ]
    invalid_utf8 = payload(timestamp_envio="?").replace(b"?", b"\xff")
    utf16 = payload().decode().encode("utf-16")
    assert_parsed_like_python(
        spark, [*wrapped, *MALFORMED_PAYLOADS, invalid_utf8, utf16]
    )


def test_handles_duplicate_unknown_and_nested_keys(spark):
    assert_parsed_like_python(
        spark, [payload()[:-1] + f", {extra}}}".encode() for extra in EXTRA_JSON_FIELDS]
    )


def test_handles_truncated_and_corrupt_payloads(spark):
    rng = random.Random(3)
    original = payload((1.5, -inf, "NaN", 4, None))
    corrupt_payloads = [original[:length] for length in range(len(original))]
    for offset in rng.choices(range(len(original)), k=3000):
        replacement = rng.choice(
            [b"", *(bytes([byte]) for byte in b'"\\{}[],:I0.e- \n')]
        )
        corrupt_payloads.append(
            original[:offset] + replacement + original[offset + rng.randrange(2) :]
        )
    assert_parsed_like_python(spark, corrupt_payloads)


def test_send_time_requires_exact_format(spark):
    texts = [
        *EDGE_CASE_TIMESTAMPS,
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59",
        "2024-01-01 00:00:60",
    ]
    texts += ["0000-01-01 00:00:00", "9999-12-31 23:59:59", "2024-01-01 00:00:00\n"]
    parsed_df = messages.parse_send_time(
        spark.createDataFrame(zip(texts), "timestamp_envio string")
    )
    assert_same_rows(
        parsed_df.collect(),
        [(text, brute_force.parse_send_time(text)) for text in texts],
    )


def test_encoding_round_trips_and_serialises_null_sensors_as_nan(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, 7, 999)
    readings_df = spark.createDataFrame(
        [(1e-7, 13123079.0, -inf, nan, None, None, sent_at)],
        f"{SENSOR_FIELDS}, classe_real int, sent timestamp_ntz",
    )
    encoded_df = messages.encode_messages(
        messages.with_send_time(readings_df, F.col("sent"))
    )

    keys = list(json.loads(encoded_df.first().payload))
    assert keys == [*SENSOR_TAGS, "classe_real", "timestamp_envio"]
    assert_same_rows(
        messages.parse_messages(encoded_df).drop("sent", "payload").collect(),
        [(1e-7, 13123079.0, -inf, nan, nan, None, "2024-03-10 02:30:07", True)],
    )


@pytest.mark.parametrize(
    ("body", "reason", "first_sensor"),
    [
        (b"", "no_payload", None),
        (b" ", "not_json_object", None),
        (b"{}", "missing_sensor", "p_tpt"),
        (payload((nan, 2, "3", None, 5)), "missing_sensor", "p_mon_ckp"),
        (payload((1, nan, 3, nan, 5)), "nan_sensor", "t_tpt"),
        (payload((inf, 2, 3, 4, 5), None, None), None, None),
    ],
)
def test_rejection_reason(spark, body, reason, first_sensor):
    result = messages.with_rejection_reason(parse_payloads(spark, [body])).first()
    assert (result.reason, result.first_sensor) == (reason, first_sensor)


@pytest.mark.parametrize("extra", ["", ', "x": "\\n"'], ids=["plain", "with an escape"])
def test_preserves_numeric_timestamp_text_and_signed_zero(spark, extra):
    body = f'{{"P-TPT": -0.0, "T-TPT": 0.0, "timestamp_envio": 1.50{extra}}}'
    parsed = parse_payloads(spark, [body.encode()]).first()
    assert (
        repr((parsed.p_tpt, parsed.t_tpt, parsed.timestamp_envio))
        == "(-0.0, 0.0, '1.50')"
    )
