"""Readers and writers: stored Parquet tables, status JSON lines, the CSV-cell
archive, and replace/append sinks."""
