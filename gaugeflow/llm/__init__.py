"""Prepare text corpora for training language models: filter, deduplicate, redact and pack.

Operators expect ``doc_id`` (integer) and ``text`` columns. Each operator documents how it handles
nulls, empty texts and duplicate rows. Nothing else in gaugeflow imports these operators.
"""
