"""Readers and writers: source table schemas, file formats and sinks."""
