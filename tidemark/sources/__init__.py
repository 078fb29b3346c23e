"""Data sources and sinks: topics, tables and working directories."""
