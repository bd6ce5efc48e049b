"""Spark SQL expressions that extract candidate PII spans and their features from a text.

Patterns are possessive or bounded and only start matching at the boundary of a character run, so a
scan takes linear time and constant stack space, even on a megabyte of letters or digits.
"""

from dataclasses import dataclass

from gaugeflow.llm.core.expressions import let, running

# Keywords that typically precede each kind of PII in English, German, Spanish or French.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write correo courriel",
    "ip": "ip ipv6 address host client login adresse",
    "card": "card visa mastercard amex credit payment karte tarjeta carte",
    "phone": "phone tel call mobile fax cell telefon teléfono téléphone",
    "ssn": "ssn social taxpayer tin passport",
    "iban": "iban account bank transfer konto cuenta compte",
    "secret": "token key secret password bearer api_key passwort clave",
    "birthdate": "born birth birthday dob geboren nacimiento naissance",
}
PII_KINDS = list(CONTEXT_KEYWORDS)

# Leading keywords and trailing units that suggest a number or code is not PII.
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn sku part ticket version build commit sha checksum total "
    "price timestamp published updated bestellung pedido commande"
)
UNITS = "kg km ms mb bytes usd eur euros items views"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex and an optional SQL predicate on ``value`` that confirms a match without a model."""

    kind: str
    pattern: str
    certain_if: str | None = None
    needs_digit: bool = True


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def _is_card_number(digits: str) -> str:
    """Build a SQL predicate that checks for 13 to 19 digits with a valid Luhn checksum."""
    terms = f"""transform(split(reverse({digits}), ''), (digit, nth) ->
        if(nth % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0)))"""
    checksum = f"aggregate({terms}, 0, (total, term) -> total + term)"
    return f"if(length({digits}) >= 13 AND length({digits}) <= 19, {checksum} % 10 = 0, false)"


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_GENERATORS = (
    # Strict patterns for well-formed values. Matches that fail validation are dropped.
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        certain_if="true",
        needs_digit=False,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain_if=rf"value RLIKE r'^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$'",
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        certain_if=_is_card_number(_extract_digits("value")),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain_if=f"{_extract_digits('value')} RLIKE '^.{{9,15}}$'",
    ),
    # Loose patterns. Matches are classified by the model.
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL}){_LOCAL}++(?i:{_AT}{_LABEL}++(?:{_DOT}{_LABEL}++)++)",
        needs_digit=False,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?=[A-Fa-f:]{0,38}\d)(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}\b",
    ),
    CandidateGenerator(
        "card", r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3} ?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)(?:\+\d{1,3} ?|0)\d{1,4}(?:[ ./-]\d{2,8}){1,4}(?!\d)"
    ),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"
    ),
    CandidateGenerator(
        "birthdate", r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\d)"
    ),
)

_CONTEXT_CHARS = 32


def candidate_spans(text: str) -> str:
    """Build a SQL array of all candidate spans in ``text``. Spans may overlap.

    Each span has ``kind``, ``start`` and ``end`` in code points, ``start_byte`` and ``end_byte``,
    the matched ``value``, the lowercase context ``before`` and ``after`` it, and a ``certain`` flag.
    """

    def concat_spans(needs_digit: bool) -> str:
        generators = (
            generator
            for generator in CANDIDATE_GENERATORS
            if generator.needs_digit == needs_digit
        )
        return f"concat({', '.join(_match_spans(text, generator) for generator in generators)})"

    return f"concat({concat_spans(False)}, if({text} RLIKE '[0-9]', {concat_spans(True)}, array()))"


def _match_spans(text: str, generator: CandidateGenerator) -> str:
    """Build a SQL array of one generator's spans, deriving offsets from match and gap lengths."""

    def end_offsets(length_fn: str) -> str:
        return running(
            f"transform(found, (value, nth) -> {length_fn}(gaps[nth]) + {length_fn}(value))"
        )

    spans = f"""transform(found, (value, nth) -> named_struct(
        'kind', '{generator.kind}',
        'start', ends[0][nth] - length(value), 'end', ends[0][nth],
        'start_byte', ends[1][nth] - octet_length(value), 'end_byte', ends[1][nth],
        'value', value,
        'before', lower(right(gaps[nth], {_CONTEXT_CHARS})),
        'after', lower(left(gaps[nth + 1], {_CONTEXT_CHARS})),
        'certain', {generator.certain_if or "false"}))"""
    if generator.certain_if:
        spans = f"filter({spans}, span -> span.certain)"
    with_offsets = let(
        "ends", f"array({end_offsets('length')}, {end_offsets('octet_length')})", spans
    )
    with_gaps = let("gaps", f"split({text}, r'{generator.pattern}', -1)", with_offsets)
    matches = f"regexp_extract_all({text}, r'{generator.pattern}', 0)"
    return let("found", matches, f"if(size(found) = 0, array(), {with_gaps})")


def features(span: str) -> str:
    """Build a SQL array of doubles holding one candidate's format and context features."""
    value, before, after = (f"{span}.{field}" for field in ("value", "before", "after"))

    def count_chars(char_class: str) -> str:
        return f"length(regexp_replace({value}, r'[^{char_class}]+', ''))"

    def keyword_distance(keywords: str) -> str:
        """Build SQL for the character distance from the nearest preceding keyword, or 99 if none."""
        pattern = rf"(?s)^.*(?<!\p{{L}})(?:{keywords.replace(' ', '|')})(?!\p{{L}})"
        return f"if({before} RLIKE r'{pattern}', length(regexp_replace({before}, r'{pattern}', '')), 99)"

    cases = " ".join(
        f"WHEN '{kind}' THEN {keyword_distance(keywords)}"
        for kind, keywords in CONTEXT_KEYWORDS.items()
    )
    pii_distance = f"CASE {span}.kind {cases} END"
    non_pii_distance = keyword_distance(NON_PII_KEYWORDS)
    format_features = [
        *(f"{span}.kind = '{kind}'" for kind in PII_KINDS),
        f"length({value})",
        *map(count_chars, ("0-9", "a-z", "A-Z", " ", r"\-", ".", ":", "/", r"(\[+")),
        rf"length(regexp_extract({value}, r'^\D*+(\d*)'))",
        f"{value} RLIKE '^0'",
        f"{value} RLIKE '(?i)[ (\\\\[]dot'",
        f"{value} RLIKE '^(?:sk[_-]|gh[ops]_|xox.-|AKIA|AIza)'",
        _is_card_number(_extract_digits(value)),
    ]
    context_features = [
        pii_distance,
        non_pii_distance,
        f"sign({non_pii_distance} - {pii_distance})",
        rf"{before} RLIKE r'(?:[\w/]|\d[.,-])\z'",
        rf"{after} RLIKE r'^(?:[\w/]|[.,-]\d)'",
        rf"{after} RLIKE r'^ ?(?:{UNITS.replace(' ', '|')})\b'",
    ]
    return f"array({', '.join(f'double({feature})' for feature in [*format_features, *context_features])})"
