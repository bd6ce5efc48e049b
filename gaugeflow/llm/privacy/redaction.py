"""PII detection and redaction in a single Spark SQL projection, without a shuffle.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
treated as PII. Looser patterns generate more candidate spans, which boosted trees classify.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.expressions import let, running
from gaugeflow.llm.privacy.candidates import candidate_spans
from gaugeflow.llm.privacy.span_model import SpanModel

_SPAN_FIELDS = ("kind", "start", "end", "certain", "probability")


def with_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``personal_data``, the PII spans in the full ``text``, ordered by position.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based code point offsets),
    a ``probability``, and a ``certain`` flag for well-formed matches. Spans may overlap, but a span
    contained in another is dropped unless it is ``certain``.

    Rows are processed independently, regardless of their other columns. Null text has no spans.
    """
    fields = ", ".join(f"'{field}', span.{field}" for field in _SPAN_FIELDS)
    filtered_spans = (
        "filter(spans, (span, nth) -> span.certain OR span.end_byte > reach[nth])"
    )
    output_spans = f"transform({filtered_spans}, span -> named_struct({fields}))"
    return docs.withColumn("personal_data", _evaluate_with_spans(model, output_spans))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, leaving the rest unchanged.

    Overlapping spans are merged and tagged with the first span's kind. Null text stays null.
    """

    def slice_sql(start: str, end: str) -> str:
        return f"string(substring(bytes, {start} + 1, {end} - {start}))"

    tagged_segment = f"concat({slice_sql('reach[nth]', 'span.start_byte')}, '[', upper(span.kind), ']')"
    segments = f"transform(spans, (span, nth) -> if(span.start_byte < reach[nth], '', {tagged_segment}))"
    joined_text = f"concat(array_join({segments}, ''), {slice_sql('reach[size(spans)]', 'length(bytes)')})"
    # Byte offsets are resolved in constant time, whereas character offsets would rescan the text.
    redacted = f"if(size(spans) = 0, text, {let('bytes', 'binary(body)', joined_text)})"
    return docs.withColumn("text", _evaluate_with_spans(model, redacted))


def _evaluate_with_spans(model: SpanModel, result_sql: str) -> Column:
    """Evaluate ``result_sql`` with ``body`` bound to the text and ``spans`` to its sorted PII spans.

    ``reach[n]`` is the maximum end byte offset of the first ``n`` spans.
    """
    scored = f"""transform({candidate_spans("body")}, span -> named_struct(
        'start', span.start, 'longest_first', -span.end, 'certain_first', NOT span.certain,
        'kind', span.kind, 'end', span.end, 'certain', span.certain,
        'start_byte', span.start_byte, 'end_byte', span.end_byte,
        'probability', if(span.certain, 1D, {model.probability_sql("span")})))"""
    is_selected = (
        f"span.certain OR span.probability >= {model.threshold_sql('span.kind')}"
    )
    spans = f"sort_array(filter({scored}, span -> {is_selected}))"
    running_max_end = running(
        "concat(array(0), transform(spans, span -> span.end_byte))", "greatest({}, {})"
    )
    body = "make_valid_utf8(coalesce(string(text), ''))"
    return F.expr(
        let(
            "body", body, let("spans", spans, let("reach", running_max_end, result_sql))
        )
    )
