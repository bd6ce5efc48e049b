"""Document-level filters for quality, toxicity and benchmark contamination."""
