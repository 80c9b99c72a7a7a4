"""Data sources and sinks: CSV feeds, relational databases and file-based tables."""
