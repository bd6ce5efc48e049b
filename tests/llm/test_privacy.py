"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random

import pytest

from gaugeflow.llm.privacy.examples import generate_synthetic_examples
from gaugeflow.llm.privacy.redaction import redact, with_personal_data
from gaugeflow.llm.privacy.span_model import fit_span_model
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, generate_text, table

FRAGMENTS = [
    *"@ . - + ( ) _ % é 😀 a Z 0 7 255 256 007 \n".split(" "),
    *(" ", " ", "ann@example.org", "a@b.c", "10.0.0.1", "1.2.3", "+44 20 7946 0958"),
    *(
        "4111111111111111",
        "4111 1111 1111 1112",
        "5500-0000-0000-0004",
        "+1 (555) 010-9999",
    ),
]

REDACTIONS = {
    "Né 😀 ann.lee@example.org, 10.0.0.255!": "Né 😀 [EMAIL], [IP]!",
    "Pay with 4111 1111 1111 1111 or ring +1 (555) 010-9999.": "Pay with [CARD] or ring [PHONE].",
    "Write to ann [at] example [dot] org soon": "Write to [EMAIL] soon",
    "then call 5550109999 at noon": "then call [PHONE] at noon",
    "a mistyped 4111111111111112 is still one": "a mistyped [CARD] is still one",
    "SSN: 123-45-6789, born 1984-03-17": "SSN: [SSN], born [BIRTHDATE]",
    'set token = "a0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f7a8b9" here': 'set token = "[SECRET]" here',
    "to DE00 1234 5678 9012 3456 78.": "to [IBAN].",
    "both +1 (555) 010-9999 192.168.100.200 here": "both [PHONE] [IP] here",
    "one overlap: 10.0.0.1@example.org": "one overlap: [EMAIL]",
}

NON_PII_TEXTS = [
    "see invoice 5550109999 and tracking 4111111111111112",
    "published 2021-03-17 at 12:30:05 as version 2.0.",
    "in commit a0b1c2d3e4f5a6b7c8d9e0f1a2b3c4d5e6f7a8b9 we met at noon",
    "it holds 1073741824 bytes; read more at example.org",
    generate_text(random.Random(12), 2000),
    "",
    None,
]


def test_rule_based_spans_match_reference_patterns(spark, span_model):
    rng = random.Random(13)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)]
    rows = with_personal_data(
        table(spark, list(enumerate([*texts, None]))), span_model
    ).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        rule_spans = [span[:3] for span in row.personal_data if span.certain]
        assert sorted(rule_spans) == sorted(
            brute_force.find_valid_pii(row.text)
        ), row.text


def test_redacts_pii_and_preserves_other_content(spark, span_model):
    expected = {**REDACTIONS, **{text: text for text in NON_PII_TEXTS}}
    docs_df = table(spark, [(None, text) for text in expected] * 2)
    redacted_df = redact(docs_df.withColumn("original", docs_df.text), span_model)
    assert redacted_df.columns == [*docs_df.columns, "original"]
    assert to_multiset(redacted_df.select("original", "text").collect()) == to_multiset(
        [*expected.items()] * 2
    )


def test_model_has_high_precision_and_recall_on_unseen_examples(spark, span_model):
    rows = with_personal_data(
        generate_synthetic_examples(spark, 2000, seed=1), span_model
    ).collect()
    expected = {(row.text, *span[1:]) for row in rows for span in row.spans}
    detected = {
        (row.text, *span[1:3]): span.certain
        for row in rows
        for span in row.personal_data
    }
    model_spans = {span for span, is_certain in detected.items() if not is_certain}
    assert len(expected & detected.keys()) >= 0.95 * len(expected)
    assert len(expected & model_spans) >= 0.95 * len(model_spans)


@pytest.mark.parametrize(
    "text, expected",
    [
        pytest.param("a" * 10**6 + " x@y.z", "a" * 10**6 + " [EMAIL]", id="letters"),
        pytest.param("1 " * 300_000, "1 " * 300_000, id="digits"),
        pytest.param("x@y" + ".z" * 200_000, "[EMAIL]", id="labels"),
        pytest.param("é x@y.z " * 30_000, "é [EMAIL] " * 30_000, id="spans"),
    ],
)
def test_very_long_texts_are_scanned_without_truncation(
    spark, span_model, text, expected
):
    assert redact(table(spark, [(1, text)]), span_model).first().text == expected


def test_detects_only_well_formed_pii_without_training_examples(spark):
    model = fit_span_model(generate_synthetic_examples(spark, 0))
    assert redact(table(spark, []), model).count() == 0
    redacted_df = redact(table(spark, [(1, "x@y.z or call 5550109999")]), model)
    assert redacted_df.first().text == "[EMAIL] or call 5550109999"
