"""Column expressions for numbers, timestamps, CSV text and JSON messages."""
