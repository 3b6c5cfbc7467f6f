"""Data sources and sinks: topics, payload formats, directories and tables."""
