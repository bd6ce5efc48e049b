"""Deduplicate documents, vectors and passages."""
