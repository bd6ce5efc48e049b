"""Data sources and sinks: tables, file sets, topics and batch directories."""
